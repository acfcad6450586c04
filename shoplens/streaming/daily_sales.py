"""Daily purchase revenue, purchase count and distinct buyers from a stream of events.

Each micro-batch is reduced to one partial row per (day, buyer) and written to its own
``batch_id=N`` folder; replaying batch N overwrites the same folder, so every event is
counted exactly once. Days come from each event's own time, so an event arriving weeks
late still lands on its day and is never dropped (no watermark discards it). The daily
table is the aggregate of the partials; distinct buyers stay exact because partials keep
the buyer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.purchases import period_purchases, with_calendar


def start_daily_sales(events: DataFrame, partials_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream writing per-batch (date, user_id) partials under ``partials_dir``."""
    purchases = with_calendar(period_purchases(events)).select("date", "user_id", "price")

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("date", "user_id").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("price").cast("decimal(20,2)").alias("sales")
        )
        partial.write.mode("overwrite").parquet(f"{partials_dir}/batch_id={batch_id}")

    writer = purchases.writeStream.foreachBatch(write_partials).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_sales(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Per day: purchases, exact revenue and exact distinct buyers, from all partials."""
    partials = spark.read.parquet(partials_dir)
    return (
        partials.groupBy("date")
        .agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
            F.count_distinct("user_id").alias("customers"),
        )
        .orderBy("date")
    )
