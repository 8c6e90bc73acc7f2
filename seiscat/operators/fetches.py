"""Bookkeeping over fetch attempts: outcomes, newest attempt per archive month,
months to skip and the period that labels a backfill.

"Newest" is the greatest ``fetched_at`` with ties to the smaller ``fetch_id``;
it is computed as a ``max`` over a struct, an aggregate that combines
map-side, instead of a ranking window. Page bodies are large and never
shuffled: pages stored with a ``has_html`` flag are not read for them at all,
others only to see whether there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.naming import snapshot_name as name_of


def has_body(pages: DataFrame) -> "F.Column":
    """Whether a fetch brought a page, from the stored flag where there is one."""
    return F.col("has_html") if "has_html" in pages.columns else F.col("html").isNotNull()


def _newest(*fields: str) -> "F.Column":
    # bitwise_not is strictly decreasing and cannot overflow, so the greatest
    # struct is the latest time with the smallest fetch id.
    return F.max(
        F.struct(
            F.col("fetched_at").alias("_t"),
            F.bitwise_not("fetch_id").alias("_i"),
            *[F.col(f) for f in fields],
        )
    )


def fetch_outcome_summary(pages: DataFrame) -> DataFrame:
    """Per URL: attempts, successes, HTTP errors, connection failures, latest outcome."""

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (
        pages.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            count_if((F.col("status") == 200) & has_body(pages)).alias("n_ok"),
            count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("n_http_error"),
            count_if(F.col("status").isNull()).alias("n_conn_error"),
            _newest("status", "fetched_at").alias("_last"),
        )
        .select(
            "url",
            "n_attempts",
            "n_ok",
            "n_http_error",
            "n_conn_error",
            F.col("_last.status").alias("last_status"),
            F.col("_last.fetched_at").alias("last_fetched_at"),
        )
    )


def month_attempts(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per archive month: its newest attempt, with error text and ``ok``.

    Months never fetched keep a row with NULL attempt fields and ``ok`` false.
    """
    newest = (
        pages.withColumn("has_html", has_body(pages))
        .filter(F.col("page_seq").isNotNull())
        .groupBy("page_seq")
        .agg(_newest("fetch_id", "status", "fetched_at", "error", "has_html").alias("_last"))
        .select("page_seq", *[F.col(f"_last.{c}").alias(c) for c in ("fetch_id", "status", "fetched_at", "error", "has_html")])
    )
    ok = F.coalesce((F.col("status") == 200) & F.col("has_html"), F.lit(False))
    return manifest.select("page_seq", "year", "month").join(newest, "page_seq", "left").withColumn("ok", ok)


def latest_fetch_per_page(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per archive month: its newest attempt and whether it succeeded."""
    return month_attempts(manifest, pages).select("page_seq", "year", "month", "fetch_id", "status", "fetched_at", "ok")


# The wait after a first failure, doubled for each further one, and the longest.
FIRST_WAIT_MINUTES, LONGEST_WAIT_MINUTES = 1, 24 * 60


def months_to_retry(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Archive months that need another fetch, why, and when it is due.

    ``never_fetched`` months are due at once (``due_at`` is NULL); ``failed``
    ones after a wait that doubles with each failure since the last success;
    ``incomplete`` ones, fetched before their month had ended, once it has.
    """
    tried = pages.filter(F.col("page_seq").isNotNull()).select(
        "page_seq", F.struct("fetched_at", F.bitwise_not("fetch_id").alias("i")).alias("at"), F.coalesce((F.col("status") == 200) & has_body(pages), F.lit(False)).alias("ok")
    )
    last_ok = tried.filter("ok").groupBy("page_seq").agg(F.max("at").alias("last_ok"))
    since = tried.join(last_ok, "page_seq", "left").filter("last_ok is null or at > last_ok")
    failures = since.groupBy("page_seq").agg(F.count(F.lit(1)).alias("n_failures"))
    named = F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.try_to_timestamp(F.concat_ws(" ", F.lit("01"), "month", "year"), F.lit("dd MMMM yyyy")))
    month_end = named + F.expr("INTERVAL 1 MONTH")
    months = month_attempts(manifest, pages).join(manifest.select("page_seq", "url"), "page_seq").join(failures, "page_seq", "left").withColumn("month_end", month_end)
    reason = F.when(F.col("fetched_at").isNull(), "never_fetched").when(~F.col("ok"), "failed").when(F.col("fetched_at") < F.col("month_end"), "incomplete")
    wait = F.least(F.lit(LONGEST_WAIT_MINUTES), FIRST_WAIT_MINUTES * F.pow(F.lit(2), F.least(F.col("n_failures") - 1, F.lit(20))))
    retry_at = F.timestamp_micros(F.unix_micros("fetched_at") + (wait * 60_000_000).cast("long"))
    return months.withColumn("reason", reason).filter("reason is not null").select(
        "page_seq",
        "url",
        "reason",
        F.when(F.col("reason") == "failed", F.col("n_failures")).otherwise(0).cast("long").alias("n_failures"),
        F.when(F.col("reason") == "failed", retry_at).when(F.col("reason") == "incomplete", F.col("month_end")).alias("due_at"),
    )


def month_report(attempts: DataFrame, extraction: DataFrame, new_events: DataFrame) -> DataFrame:
    """What became of every archive month of a backfill.

    ``extraction`` holds ``(fetch_id, found, n_rows, n_short)`` and
    ``new_events`` ``(fetch_id, n_new_events)`` of the fetches that were read.
    ``outcome`` is ``loaded`` or the first thing that went wrong; only loaded
    months have counts.
    """
    outcome = (
        F.when(F.col("fetch_id").isNull(), "never_fetched")
        .when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .when(~F.col("has_html"), "no_body")
        .when(~F.coalesce("found", F.lit(False)), "no_table")
        .otherwise("loaded")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_short", "n_new_events")]
    return (
        attempts.join(extraction.select("fetch_id", "found", "n_rows", "n_short"), "fetch_id", "left")
        .join(new_events, "fetch_id", "left")
        .select("page_seq", "year", "month", "fetch_id", "status", "error", outcome.alias("outcome"), *counts)
    )


def skip_failed_pages(latest: DataFrame) -> DataFrame:
    """Months whose newest attempt succeeded; older successes are not used."""
    return latest.filter("ok").select("page_seq", "year", "month", "fetch_id")


def last_fetched_period(kept: DataFrame) -> DataFrame:
    """The kept month with the greatest position in the list; 0 or 1 row."""
    return kept.orderBy(F.col("page_seq").desc()).limit(1).select("year", "month")


def latest_bulletin_fetch(pages: DataFrame) -> DataFrame:
    """The newest attempt at the latest-bulletin page (no archive position),
    without its body."""
    return (
        pages.filter(F.col("page_seq").isNull())
        .select("fetch_id", "status", "fetched_at", has_body(pages).alias("has_html"))
        .orderBy(F.col("fetched_at").desc(), F.col("fetch_id").asc())
        .limit(1)
    )


def snapshot_names(pages: DataFrame) -> DataFrame:
    """The snapshot file name each fetch lands as, from its fetch time in UTC."""
    return pages.select("fetch_id", name_of("fetched_at").alias("snapshot_name"))
