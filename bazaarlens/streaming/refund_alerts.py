"""Alerts on refunds made unusually soon after their order, while posts arrive as a stream.

Orders and refunds of one stream of posts are joined as streams.  Spark keeps both
sides in its state, as a refund may arrive long before or after its order, so an
alert is written with the batch that completes the pair.  Progress and state are
saved in the checkpoint and results are committed with them: a restart repeats
nothing and misses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.sources.shop import ORDER, REFUND, SCHEMAS

ALERTS = "refund_id bigint, order_id bigint, order_date timestamp_ntz, refund_date timestamp_ntz, seconds_after bigint"


def _microseconds(moment: Column) -> Column:
    return F.unix_micros(moment.cast("timestamp"))


def quick_refunds(orders: DataFrame, refunds: DataFrame, hours: float) -> DataFrame:
    """Refunds dated at or after their order but less than ``hours`` later; works on tables and streams."""
    orders = orders.where((F.col("post_type") == ORDER) & F.col("post_date").isNotNull()).select(F.col("ID").alias("order_id"), F.col("post_date").alias("order_date"))
    refunds = refunds.where((F.col("post_type") == REFUND) & F.col("post_date").isNotNull()).select(
        F.col("ID").alias("refund_id"), F.col("post_parent").alias("order_id"), F.col("post_date").alias("refund_date")
    )
    after = _microseconds(F.col("refund_date")) - _microseconds(F.col("order_date"))
    pairs = refunds.join(orders, "order_id").withColumn("after", after).where((F.col("after") >= 0) & (F.col("after") < int(hours * 3_600_000_000)))
    return pairs.select("refund_id", "order_id", "order_date", "refund_date", F.floor(F.col("after") / 1_000_000).cast("bigint").alias("seconds_after"))


def refund_alerts_stream(spark, posts_dir: str, state_dir: str, hours: float = 48, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every posts file available in ``posts_dir`` and return all alerts so far.

    ``file_pattern`` (a glob on file names) picks the posts files when the folder
    holds other files too.  Calling again with the same ``state_dir`` resumes where
    the saved progress ends; alerts are appended to ``state_dir/alerts``.
    """
    state = state_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Two readers of the same files, as each side of the join needs other posts.
    alerts = quick_refunds(reader.parquet(posts_dir), reader.parquet(posts_dir), hours)
    query = alerts.writeStream.format("parquet").option("path", f"{state}/alerts").option("checkpointLocation", f"{state}/checkpoint").outputMode("append")
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{state}/alerts")
