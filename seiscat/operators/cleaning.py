"""Row-preserving cleaning of raw bulletin records and its quality checks.

``clean_bulletin`` is one projection of built-in expressions: no shuffle, no
Python, and it keeps every row. The quality report and the quarantine compare
raw against cleaned values in the same pass, so each costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions import cleaning as C
from seiscat.schemas import RAW_FIELDS

# Raw fields whose conversion can fail, in report order.
CONVERTED_FIELDS = ["datetime", "latitude", "longitude", "depth_km", "magnitude"]


def cleaned_columns(prefix: str = "", fixes=None) -> dict:
    """Cleaned expressions over raw text columns (optionally prefixed)."""
    raw = {name: F.col(prefix + name) for name in RAW_FIELDS}
    location = C.clean_location(raw["relative_location"])
    return {
        "datetime": C.parse_event_time(C.expand_month_names(raw["datetime"])),
        "latitude": C.cast_coordinate(raw["latitude"]),
        "longitude": C.cast_coordinate(raw["longitude"]),
        "depth_km": C.guard_depth(raw["depth_km"]),
        "magnitude": C.cast_magnitude(raw["magnitude"]),
        "relative_location": location,
        "province": C.correct_province(C.extract_province(location), fixes),
    }


def clean_bulletin(raw: DataFrame, fixes=None, keep: list[str] | None = None) -> DataFrame:
    """Type and clean every raw record and add its province; never drops a row.

    ``keep`` lists pass-through columns placed first (by default ``path`` and
    ``line_no`` when present). A bad field becomes NULL only in its own column.
    """
    if keep is None:
        keep = [c for c in ("path", "line_no") if c in raw.columns]
    # The expanded time text feeds both the shape check and the parser; as its
    # own column it is computed once (Spark does not merge projections that
    # would repeat a non-trivial expression).
    staged = raw.select(*keep, *RAW_FIELDS, C.expand_month_names("datetime").alias("_time_text"))
    exprs = cleaned_columns(fixes=fixes)
    exprs["datetime"] = C.parse_event_time(F.col("_time_text"))
    return staged.select(*keep, *[e.alias(name) for name, e in exprs.items()])


def _failed(name: str, cleaned) -> "F.Column":
    return F.col(name).isNotNull() & cleaned.isNull()


def parse_quality_report(raw: DataFrame) -> DataFrame:
    """Per file: records, values that failed to convert, empty records, no province."""
    exprs = cleaned_columns()
    all_null = F.coalesce(*[F.col(n) for n in RAW_FIELDS]).isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return raw.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(_failed("datetime", exprs["datetime"])).alias("bad_datetime"),
        count_if(_failed("latitude", exprs["latitude"])).alias("bad_latitude"),
        count_if(_failed("longitude", exprs["longitude"])).alias("bad_longitude"),
        count_if(_failed("depth_km", exprs["depth_km"])).alias("bad_depth"),
        count_if(_failed("magnitude", exprs["magnitude"])).alias("bad_magnitude"),
        count_if(all_null).alias("null_fields"),
        count_if(exprs["province"] == "").alias("no_province"),
    )


def bad_value_quarantine(raw: DataFrame) -> DataFrame:
    """Records with at least one unconvertible value, naming the failed fields.

    The raw fields are returned unchanged; loading carries on separately with
    the same records cleaned to NULLs.
    """
    exprs = cleaned_columns()
    reasons = F.filter(
        F.array(*[F.when(_failed(n, exprs[n]), F.lit(n)) for n in CONVERTED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select("path", "line_no", reasons.alias("reasons"), *RAW_FIELDS)
        .filter(F.size("reasons") > 0)
    )
