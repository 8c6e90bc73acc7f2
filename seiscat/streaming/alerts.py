"""Alerts on strong earthquakes, raised as snapshots land.

What a stream has to remember of an event is its last alert. Alerts are kept by
event month with the micro-batch that raised them, and a micro-batch looks up
only the months it touches. It ignores alerts of its own number and later ones,
and replaces its output folder: a batch repeated after a crash raises the same
alerts again instead of more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seiscat.functions.keys import event_month
from seiscat.operators.cleaning import clean_bulletin
from seiscat.operators.versions import EVENT, magnitude_statements, new_alerts
from seiscat.schemas import PARTITION_COLUMN, RAW_FIELDS
from seiscat.session import path_exists

ALERT_SCHEMA = "datetime timestamp, latitude decimal(5,2), longitude decimal(5,2), alert_no int, magnitude decimal(3,1), issued_at timestamp"
MEMORY_SCHEMA = f"{ALERT_SCHEMA}, batch_id long, {PARTITION_COLUMN} string"


class MagnitudeAlerts:
    """Alerts below ``root``: one folder for each micro-batch that raised some,
    and the stream's memory by event month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.issued = f"{root.rstrip('/')}/issued"
        self.memory = f"{root.rstrip('/')}/memory"

    def last_alerts(self, months: list[str], before_batch: int) -> DataFrame:
        """The last alert of each event of these months before a micro-batch."""
        if not path_exists(self.spark, self.memory):
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        known = self.spark.read.schema(MEMORY_SCHEMA).parquet(self.memory)
        known = known.filter(F.col(PARTITION_COLUMN).isin(months) & (F.col("batch_id") < before_batch))
        return known.groupBy(*EVENT).agg(F.max(F.struct("alert_no", "magnitude")).alias("last")).select(*EVENT, "last.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: write the alerts that newly landed files raise."""
        clean = clean_bulletin(batch.select("path", "modification_time", *RAW_FIELDS), keep=["path", "modification_time"])
        statements = magnitude_statements(clean).withColumn(PARTITION_COLUMN, event_month("datetime")).persist()
        months = sorted(r[0] for r in statements.select(PARTITION_COLUMN).distinct().collect())
        output = f"{self.issued}/batch_id={batch_id}"
        new_alerts(statements.drop(PARTITION_COLUMN), self.last_alerts(months, batch_id)).write.mode("overwrite").parquet(output)
        raised = self.spark.read.schema(ALERT_SCHEMA).parquet(output)
        remembered = raised.withColumns({"batch_id": F.lit(batch_id).cast("long"), PARTITION_COLUMN: event_month("datetime")})
        remembered.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.memory)
        statements.unpersist()

    def read(self) -> DataFrame:
        """All alerts raised so far."""
        if not path_exists(self.spark, self.issued):
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self.spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(self.issued).drop("batch_id")


def start_magnitude_alerts(raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise alerts as snapshots land.

    Files of one micro-batch are taken by modification time, then path; those
    of a later one are taken to be newer.
    """
    alerts = MagnitudeAlerts(raw_stream.sparkSession, root)
    writer = raw_stream.writeStream.foreachBatch(alerts.apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
