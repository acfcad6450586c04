"""Event-type counts and shares kept current from a stream of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.reports import event_mix_from_counts


def start_event_mix(events: DataFrame, snapshot_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count events per raw type in the state store and publish the full mix per batch.

    The aggregation is keyed by event type only, so its state is a handful of rows. In
    complete mode each micro-batch sees every count; the published snapshot (with shares)
    overwrites the previous one, so a replayed batch republishes the same snapshot.
    """
    counts = events.groupBy("event_type").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        event_mix_from_counts(batch).coalesce(1).write.mode("overwrite").parquet(snapshot_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_mix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The latest published event mix, largest first."""
    return spark.read.parquet(snapshot_dir).select("action", "count", "pct").orderBy(F.col("count").desc(), "action")
