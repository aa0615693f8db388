"""Copying the six shop tables from the live shop database into the lake.

Every later job reads the lake copy.  Each table is written in full with the
source's column names and types (ids as 64-bit integers, dates as timestamps
without zone, meta values as text): no row is dropped, changed, trimmed or
deduplicated.  The rows read are counted in the same pass as the write
(``DataFrame.observe``), so the live source is read once, and the count is
checked against the written copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bazaarlens.session import fresh_dir, stored
from bazaarlens.sources.shop import TABLES, Shop, read_shop_parquet, with_declared_types


def snapshot_shop_tables(shop: Shop, lake_dir: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Write each table to ``lake_dir/<table>.parquet`` (replacing an earlier copy); return (table_name, rows).

    The copy has the layout ``read_shop_parquet`` reads, so every job can run on it.
    """
    spark = shop.posts.sparkSession
    results = []
    for table in tables:
        path = f"{lake_dir.rstrip('/')}/{table}.parquet"
        seen = Observation(f"snapshot_{table}")
        source = with_declared_types(shop.table(table), table)
        source.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        read = int(seen.get["rows"])
        written = spark.read.parquet(path).count()
        if written != read:
            raise RuntimeError(f"{table}: read {read} rows but {written} were written")
        results.append((table, written))
    return spark.createDataFrame(results, "table_name string, rows bigint")


# Neighbouring entities compared at once, as a power of two.
BLOCK_BITS = 4


def changed_entities(now: DataFrame, before: DataFrame) -> DataFrame:
    """Entities whose rows differ: (entity_id, added, removed), repeated rows counted.

    The first column names the entity.  Row counts and hash sums over blocks of
    neighbouring entities find the blocks that differ; only their rows are shuffled
    and compared value by value.
    """
    entity = now.columns[0]
    both = now.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    both = both.withColumn("block", F.coalesce(F.shiftright(entity, BLOCK_BITS), F.lit(0)))
    row = F.xxhash64(*now.columns).cast("decimal(38,0)")
    sums = both.groupBy("block").agg(F.sum("side").alias("rows"), F.sum(row * F.col("side")).alias("hashes"))
    suspects = stored(sums.where("rows != 0 or hashes != 0").select("block"), "changed-blocks")
    rows = both.join(suspects, "block", "left_semi").groupBy(*now.columns).agg(F.sum("side").alias("surplus"))
    return rows.where("surplus != 0").groupBy(F.col(entity).alias("entity_id")).agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("removed")
    )


def refresh_shop_tables(shop: Shop, lake_dir: str) -> DataFrame:
    """Bring the lake copy up to date and list what changed: (table_name, entity_id, added, removed).

    The list is also kept in ``lake_dir/changes/`` for later jobs, one folder a run,
    and written before any table is replaced.  Tables without changes keep their files.
    The source is read once, into a folder of this run that is removed at the end, so
    the list and the new copy come from the same rows.
    """
    spark = shop.posts.sparkSession
    incoming = fresh_dir(spark, "incoming")
    try:
        snapshot_shop_tables(shop, incoming)
        now, copy = read_shop_parquet(spark, incoming), read_shop_parquet(spark, lake_dir)
        changes = [
            changed_entities(now.table(table), copy.table(table)).select(F.lit(table).alias("table_name"), "entity_id", "added", "removed")
            for table in TABLES
        ]
        path = f"{lake_dir.rstrip('/')}/changes/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
        reduce(DataFrame.unionByName, changes).write.parquet(path)
        listed = spark.read.schema("table_name string, entity_id bigint, added bigint, removed bigint").parquet(path)
        changed = {r.table_name for r in listed.select("table_name").distinct().collect()}
        snapshot_shop_tables(now, lake_dir, [table for table in TABLES if table in changed])
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(incoming)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return listed
