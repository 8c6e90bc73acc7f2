"""Fetching bulletin pages over HTTP on executors.

The manifest is spread over a bounded number of partitions, which bounds the
number of concurrent requests to the bulletin site, and each partition
fetches its URLs in an Arrow-batched ``mapInPandas``. A failure is a row with
``status`` and ``error``, never an exception, so one bad month does not stop
a backfill. TLS certificates are verified and every request has a timeout.

The transport is injectable: any picklable callable ``url -> (status, body
bytes, content type)`` that raises ``OSError`` on a connection failure.
"""

from __future__ import annotations

import sys
import datetime as dt
import re
import ssl
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.schemas import FETCH_SCHEMA

# The functions below run in Python workers; ship them with the task instead
# of requiring this package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str], tuple]

DEFAULT_TIMEOUT_S = 30.0
DEFAULT_PARALLELISM = 8
_META_CHARSET = re.compile(rb"""<meta[^>]+charset=["']?([A-Za-z0-9_-]+)""", re.IGNORECASE)


class UrllibTransport:
    """GET with certificate verification and a timeout."""

    def __init__(self, timeout: float = DEFAULT_TIMEOUT_S, user_agent: str = "seiscat/1"):
        self.timeout = timeout
        self.user_agent = user_agent

    def __call__(self, url: str):
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        ctx = ssl.create_default_context()
        try:
            with urllib.request.urlopen(req, timeout=self.timeout, context=ctx) as resp:
                return resp.status, resp.read(), resp.headers.get("Content-Type", "")
        except urllib.error.HTTPError as err:
            return err.code, err.read() if err.fp else b"", err.headers.get("Content-Type", "") if err.headers else ""


PAGES_AT_ONCE = 16


def decode_page(body: bytes, content_type: str = "") -> str:
    """Declared charset (header, then meta tag), else UTF-8, else Windows-1252."""
    declared = None
    m = re.search(r"charset=([A-Za-z0-9_-]+)", content_type or "", re.IGNORECASE)
    if m:
        declared = m.group(1)
    else:
        mm = _META_CHARSET.search(body)
        if mm:
            declared = mm.group(1).decode("ascii", "ignore")
    for enc in [e for e in (declared, "utf-8") if e]:
        try:
            return body.decode(enc)
        except (LookupError, UnicodeDecodeError):
            continue
    return body.decode("cp1252", errors="replace")


def _fetch_batches(batches: Iterator[pd.DataFrame], transport: Transport) -> Iterator[pd.DataFrame]:
    """Pages are returned a few at a time, so that a task holds few of them."""
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if len(out) == PAGES_AT_ONCE:
                yield _fetched(out)
                out = []
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, html, error = None, None, None
            try:
                code, body, ctype = transport(row.url)
                status = int(code)
                if status == 200:
                    html = decode_page(body, ctype)
                else:
                    error = f"{status} Error for url: {row.url}"
            except Exception as exc:  # connection failures become rows
                error = f"{type(exc).__name__}: {exc}"
            out.append((row.page_seq, row.year, row.month, row.url, fetched_at, status, html, error))
        yield _fetched(out)


def _fetched(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames())
    frame["status"] = frame["status"].astype("Int32")
    return frame


def fetch_pages(manifest: DataFrame, transport: Transport | None = None, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """One row per manifest URL with fetch time, status, decoded page or error.

    Each action re-runs the fetches; write the result once (see
    ``seiscat.plans``) before using it twice.
    """
    tr = transport or UrllibTransport()
    src = manifest.select(
        F.col("page_seq").cast("long"), F.col("year").cast("string"), F.col("month").cast("string"), "url"
    ).repartition(parallelism)
    return src.mapInPandas(lambda it: _fetch_batches(it, tr), FETCH_SCHEMA)


def archive_manifest(spark, years: list[str], months: list[str], template: str) -> DataFrame:
    """Years x months, year first, as ``(page_seq, year, month, url)``.

    ``template`` is formatted with ``year`` and ``month``, for example
    ``https://host/monthly/{year}/{year}_{month}.html``. The inputs are two
    short configuration lists, so the product is built as literal rows.
    """
    rows = [
        (seq, str(y), str(m), template.format(year=y, month=m))
        for seq, (y, m) in enumerate((y, m) for y in years for m in months)
    ]
    return spark.createDataFrame(rows, "page_seq long, year string, month string, url string")
