"""Column expressions that type and clean raw bulletin text.

Each function maps a Column to a Column using Spark built-ins only, so a whole
cleaning projection stays inside whole-stage code generation. Every conversion
uses a ``try_`` form: a bad value becomes NULL in its own column and never
fails the job, with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English months as the bulletin should name them. It also writes their first
# three letters.
MONTHS = [
    "January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December",
]

# A text as words (letters, digits, underscores of any script) and what stands between.
_WORDS_AND_GAPS = r"([\p{L}\p{N}_]+|[^\p{L}\p{N}_]+)"

_SHORT_MONTH = rf"(?<![\p{{L}}\p{{N}}_])({'|'.join(month[:3] for month in MONTHS if len(month) > 3)})(?![\p{{L}}\p{{N}}_])"

# The bulletin's 12-hour time layout, e.g. "05 March 2024 - 01:07 PM".
EVENT_TIME_PATTERN = "dd MMMM yyyy - hh:mm a"

# The same layout as a regular expression. The parser alone accepts a few near
# misses (a one-digit hour, stray spaces); this guard rejects them.
_EVENT_TIME_SHAPE = r"^[0-9]{2} [A-Za-z]+ [0-9]{4} - [0-9]{2}:[0-9]{2} [AaPp][Mm]\z"

# A plain decimal number; an exponent and outer white space are let through.
_DECIMAL = r"^[\x00-\x20]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[\x00-\x20]*\z"

# Known wrong province captures and their corrections, applied in order.
PROVINCE_FIXES = [("Municipality Of Sarangani", "Davao Occidental")]

# Unicode White_Space plus the file/group/record/unit separators U+001C-U+001F.
_EDGE_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_EDGE_SPACE}+|{_EDGE_SPACE}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_month_names(c) -> Column:
    """Write out months that stand abbreviated as words of their own; case counts.

    Only texts that hold such a word are taken apart.
    """
    full = F.create_map(*[F.lit(text) for month in MONTHS for text in (month[:3], month)])
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORDS_AND_GAPS), F.lit(1))
    expanded = F.array_join(F.transform(pieces, lambda piece: F.coalesce(F.try_element_at(full, piece), piece)), "")
    return F.when(_col(c).rlike(_SHORT_MONTH), expanded).otherwise(_col(c))


def parse_event_time(c) -> Column:
    """Read expanded bulletin time text as a UTC timestamp; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def _number(c, kind: str) -> Column:
    """Text with digits on both sides of any point, cast; the cast alone takes more."""
    text = _col(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast(kind))


def cast_coordinate(c) -> Column:
    """Decimal text to decimal(5,2), half away from zero, NULL on junk or overflow."""
    return _number(c, "decimal(5,2)")


def cast_magnitude(c) -> Column:
    """Decimal text to decimal(3,1), half away from zero, NULL on junk or overflow."""
    return _number(c, "decimal(3,1)")


def guard_depth(c) -> Column:
    """All-digit text to int (leading zeros ignored); signs, points and junk give NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def delete_control_chars(c) -> Column:
    """Delete CR, LF and tab without leaving a space."""
    return F.translate(_col(c), "\r\n\t", "")


def collapse_spaces(c) -> Column:
    """Reduce each run of ASCII spaces to one; no trimming, other white space kept."""
    return F.regexp_replace(_col(c), " {2,}", " ")


def clean_location(c) -> Column:
    """Location text as stored: control characters deleted, then spaces collapsed."""
    return collapse_spaces(delete_control_chars(c))


def extract_province(c) -> Column:
    """Text between the first '(' and the next ')'; '' without such a pair, NULL for NULL."""
    return F.regexp_extract(_col(c), r"\(([^)]*)\)", 1)


def correct_province(c, fixes=None) -> Column:
    """Apply case-sensitive substring fixes to a captured province."""
    out = _col(c)
    for old, new in PROVINCE_FIXES if fixes is None else fixes:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_cell_text(c) -> Column:
    """Strip Unicode white space (no-break space included) from both ends."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def strip_cells(c) -> Column:
    """strip_cell_text applied to every element of an array of cell texts."""
    return F.transform(_col(c), strip_cell_text)
