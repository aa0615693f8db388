"""The all-time vendor report kept current while item attribute rows arrive as a stream.

Item attribute rows arrive as files.  Structured Streaming tracks which files
each micro-batch took in its checkpoint, so a restart resumes where the saved
progress ends.  A batch lands its rows in a partition of its own that a replay
overwrites, rebuilds the order months that these rows touch in a line table, and
publishes the report from there as a new version.

Rows carry nothing of their order's state, which may still change.  So after the
files at hand the line table is compared with all its inputs once: that also covers
orders that were completed, reopened or dated anew since the last run, and runs in
which no file arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators.lines import LINE_KEYS
from bazaarlens.plans.export import run_version
from bazaarlens.plans.line_facts import line_inputs, months_of_items, period_lines_from_facts, refresh_line_facts
from bazaarlens.plans.reports import report_by_vendor
from bazaarlens.session import path_exists
from bazaarlens.sources.shop import SCHEMAS, Shop


def vendor_sales_stream(
    shop: Shop,
    meta_dir: str,
    state_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every file available in ``meta_dir`` and return the current report.

    ``shop`` supplies the other five tables as they are; its own
    ``order_itemmeta`` is ignored.  ``file_pattern`` (a glob on file names)
    picks the attribute files when the folder holds other files too.  Stopping
    and calling again with the same ``state_dir`` resumes where the saved
    progress ends.
    """
    spark = shop.posts.sparkSession
    state = state_dir.rstrip("/")
    landed_dir = f"{state}/landed"
    reader = spark.readStream.schema(SCHEMAS["order_itemmeta"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(meta_dir).where(F.col("meta_key").isin(list(LINE_KEYS)))

    def landed() -> Shop:
        schema = SCHEMAS["order_itemmeta"]
        if not path_exists(spark, landed_dir):
            return shop.with_tables(order_itemmeta=spark.createDataFrame([], schema))
        return shop.with_tables(order_itemmeta=spark.read.schema(schema + ", batch_id bigint").parquet(landed_dir).drop("batch_id"))

    def publish(arrived: DataFrame | None) -> None:
        # The items with their orders are joined once, to find, compare and rebuild the months.
        inputs = line_inputs(shop).persist()
        try:
            months = None if arrived is None else months_of_items(shop, arrived)
            lines, changed = refresh_line_facts(landed(), f"{state}/lines", months)
        finally:
            inputs.unpersist()
        # Names shown may change without any line, so the last publication of a run never waits for one.
        if changed or arrived is None:
            report = report_by_vendor(shop, lines=period_lines_from_facts(shop, lines))
            report.write.parquet(f"{state}/result/{VERSION}={run_version()}")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        folder = f"{landed_dir}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        publish(spark.read.schema(SCHEMAS["order_itemmeta"]).parquet(folder))

    rows.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    publish(None)
    return current_vendor_report(spark, state_dir)


VERSION = "version"


def current_vendor_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report published last; it can be read while a stream is running."""
    results = f"{state_dir.rstrip('/')}/result"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(results)
    versions = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    done = [v.getPath().getName() for v in versions if path_exists(spark, f"{results}/{v.getPath().getName()}/_SUCCESS")]
    return spark.read.parquet(f"{results}/{max(done)}")
