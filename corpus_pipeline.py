"""Turn raw documents into training tokens: filter, deduplicate, mix, encode.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet into the shared checkpoint folder, and the next stage
reads it from there.  All stages but the last return the columns of documents.
Each row is decided on by itself, also where rows share a doc_id or have none:
rows are told apart by their places in the Parquet files that ``docs`` reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from bazaarlens.llm.jobs import tokenizer_file
from bazaarlens.session import fresh_dir


def _place() -> Column:
    """The file of a row and its number there."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number"))


def _keyed(docs: DataFrame, *order: Column) -> DataFrame:
    """Add ``_key``, different for each row and sorted by ``order``, then content, so that places decide between equal rows only."""
    return docs.withColumn("_key", F.struct(*order, F.xxhash64("text", "lang", "source").alias("content"), _place().alias("place")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    places = rejected.select(F.col("doc_id.place").alias("_place"))
    return docs.withColumn("_place", _place()).join(places, "_place", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents graded toxic by a model fitted on the folder's labels."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, toxicity.grade_toxicity(_keyed(docs), model, id_col="_key").where("toxic"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(_keyed(docs, F.col("doc_id")), id_col="_key").where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id come last."""
    keyed = _keyed(docs, F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"))
    return _without(docs, simhash.near_duplicates(keyed, shingle=3, distance=3, id_col="_key").where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target size.

    A document stands in the result as often as the mix takes its words, rounded
    to whole texts.  Documents without words stay once.
    """
    taken = mixing.mix_sources(_keyed(docs), row_col="_key")
    copies = taken.select(F.col("row.place").alias("_place"), F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int").alias("_copies"))
    repeated = docs.withColumn("_place", _place()).join(copies.where("_copies != 1"), "_place", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return repeated.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns (doc_id, token_ids)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
