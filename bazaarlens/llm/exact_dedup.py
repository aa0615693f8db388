"""Exact duplicates through counting quotient filters.

Each text's 64-bit fingerprint is split into a quotient (its high bits) and a
remainder.  Every partition folds its fingerprints into one filter: per quotient,
the sorted remainders with their counts.  Filters merge without loss by merging
the sorted remainders of equal quotients.  Fingerprints counted more than once send
their documents' bytes to verification.  A bitmap of these fingerprints, of bounded
size, keeps the texts of nearly all other documents out of the shuffle; beyond some
hundred million repeated texts it lets more of them through, and results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import CompactFilter, cut, map_batches

# Fingerprints that one quotient of the merged filter holds on average.
RUN_LENGTH = 200_000


def _normalised(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased and every other character as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _fingerprint(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def build_filter(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One counting filter per partition: (quotient, sorted remainders, their counts)."""
    remainder_bits = np.uint64(64 - quotient_bits)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch["fingerprint"].to_numpy(np.int64).view(np.uint64) for batch in batches]
        if not held:
            return
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        found, begins = np.unique(values >> remainder_bits, return_index=True)
        remainders = values & np.uint64((1 << int(remainder_bits)) - 1)
        yield pd.DataFrame({
            "quotient": found.astype(np.int64),
            "remainders": [x.tobytes() for x in np.split(remainders, begins[1:])],
            "counts": [x.astype(np.int64).tobytes() for x in np.split(counts, begins[1:])],
        })

    return fingerprints.mapInPandas(fold, "quotient long, remainders binary, counts binary")


def merge_filters(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge filters by quotient; returns the fingerprints counted more than once."""

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders = np.concatenate([np.frombuffer(x, np.uint64) for x in runs["remainders"]])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in runs["counts"]])
        order = np.argsort(remainders, kind="stable")
        values, begins = np.unique(remainders[order], return_index=True)
        totals = np.add.reduceat(counts[order], begins)
        quotient = np.uint64(runs["quotient"].iloc[0]) << np.uint64(64 - quotient_bits)
        return pd.DataFrame({"fingerprint": (values[totals > 1] | quotient).view(np.int64), "copies": totals[totals > 1]})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, copies long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes agree after lower-casing A-Z; null counts
    as the empty text.  Of equal texts the row with the largest id stays (null
    ids are smallest; of rows that also share the id, one stays).  An empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def digest(batch) -> list:
        data = [_normalised(x) for x in batch.column("text").to_pylist()]
        return [batch.column("doc_id"), [_fingerprint(x) for x in data], [hashlib.sha256(x).hexdigest() for x in data]]

    kind = texts.schema["doc_id"].dataType.simpleString()
    digests = cut(map_batches(texts, digest, f"doc_id {kind}, fingerprint long, text_sha256 string").withColumn("row", F.monotonically_increasing_id()))
    quotient_bits = max(4, int(np.ceil(np.log2(digests.count() / RUN_LENGTH + 1))))
    repeated = cut(merge_filters(build_filter(digests.select("fingerprint"), quotient_bits), quotient_bits))
    may_repeat = CompactFilter(repeated.select(F.col("fingerprint").cast("string")), "fingerprint")

    def bytes_of(batch) -> list:
        data = [_normalised(x) for x in batch.column("text").to_pylist()]
        prints = [_fingerprint(x) for x in data]
        passed = np.flatnonzero(may_repeat.passes([str(x).encode() for x in prints]))
        data = [data[i] for i in passed]
        return [pa.array([prints[i] for i in passed], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in data], pa.string()), pa.array(data, pa.binary())]

    # Byte verification: grouping by the bytes themselves compares them; partial
    # aggregation leaves one copy of a text per task before the shuffle.
    suspects = map_batches(texts.select("text"), bytes_of, "fingerprint long, text_sha256 string, bytes binary")
    same_bytes = suspects.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256", "bytes").agg(F.count("*").alias("n"))
    verified = same_bytes.groupBy("text_sha256").agg(F.sum("n").alias("group_size"), F.count("*").alias("texts")).where("group_size > 1")
    last = digests.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"))
    # A table of its own, so that Spark can split the rows of a large group in the last join.
    groups = cut(verified.join(last, "text_sha256").select(
        "text_sha256", "last",
        F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest"))).cast("long").alias("group_size"),
    ))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
