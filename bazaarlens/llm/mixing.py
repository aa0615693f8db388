"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Sources get integer numbers of equal-token blocks by highest quotients, and
pass them on to their regions and these to their shards (bounded groups of
shards and of documents) the same way.  In a shard, documents stand in a seeded order; whole passes over the shard and one
seeded run of blocks make up its quota.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.common import WORD, cut


def sainte_lague(votes: Sequence[float], seats: int) -> np.ndarray:
    """Seats for each party: the ``seats`` highest quotients votes / (1, 3, 5, ...); ties go to the first."""
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    if votes.sum() <= 0:
        return won
    sure = seats - len(votes) / 2 - 1
    if sure > 0:  # every quotient above this divisor's is among the highest
        won = np.floor(votes / (votes.sum() / sure) + 0.5).astype(np.int64)
    heap = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(won.sum())):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add each source's target words: ``share`` of all words by weight, none above ``most_repeats`` times its size.

    What a capped source leaves is shared again by weight, which ends with one
    common level per weight for all sources below their caps.  The table has
    one row per source.
    """
    by_name, by_cap = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fill", "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everywhere = Window.partitionBy()
    ranked = sources.withColumn("weight", weight).withColumn("cap", most_repeats * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight"))
    left = share * F.sum("source_size").over(everywhere) - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")
    level = ranked.withColumn("level", left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    common = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everywhere)
    return level.withColumn("target", F.least("cap", F.coalesce(common, F.col("fill")) * F.col("weight"))).drop("weight", "cap", "fill", "level")


def share_blocks(parts: DataFrame, whole: Sequence[str], part: str) -> DataFrame:
    """Replace the ``blocks`` of each whole by those of its parts, apportioned by their ``words``."""

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(part)
        return rows.assign(blocks=sainte_lague(rows["words"], int(rows["blocks"].iloc[0])))

    return parts.groupBy(*whole).applyInPandas(divide, parts.schema)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 32,
    shard_documents: int = 1000,
    region_shards: int = 10_000,
    seed: int = 20240229,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    ``size`` counts words (null text: 0); ``taken`` is the number of words the
    mix takes from the document, repeats counted, at most ``most_repeats`` times
    its size.  Sources take the weights in turn by name, null last.  The result
    depends only on rows and seed.  An empty table gives no rows.
    ``row_col`` names a column that orders rows with equal ids and sizes; the
    result then has it too, as ``row``.
    """
    row = ["row"] if row_col else []
    rows = cut(docs.select(
        *[F.col(row_col).alias(name) for name in row],
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, share, most_repeats)

    def to_sources(all_sources: pd.DataFrame) -> pd.DataFrame:
        all_sources = all_sources.sort_values("source", na_position="last")
        return all_sources.assign(blocks=sainte_lague(all_sources["target"], round(all_sources["target"].sum() / block_words)))

    quotas = cut(sources.groupBy().applyInPandas(to_sources, "source string, source_size long, documents long, target double, blocks long"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    dealt = rows.alias("r").join(quotas.alias("q"), same_source("r", "q")).select(
        "r.doc_id", "r.source", "r.size", "q.source_size", "q.target", "q.blocks", *row, order.alias("order"),
        F.pmod(F.xxhash64(order), F.ceil(F.col("documents") / shard_documents)).alias("shard"),
    )

    totals = dealt.groupBy("source", "blocks", F.floor(F.col("shard") / region_shards).alias("region"), "shard").agg(F.sum("size").alias("words"))
    regions = share_blocks(totals.groupBy("source", "blocks", "region").agg(F.sum("words").alias("words")), ["source"], "region")
    in_regions = totals.alias("t").join(regions.alias("g"), same_source("t", "g") & (F.col("t.region") == F.col("g.region")))
    shards = share_blocks(in_regions.select("t.source", "t.region", "t.shard", "t.words", "g.blocks"), ["source", "region"], "shard")
    placed = dealt.withColumn("end", F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size", *row).rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.alias("p").join(
        shards.select("source", "shard", F.col("words").alias("shard_size"), F.col("blocks").alias("quota")).alias("s"),
        same_source("p", "s") & (F.col("p.shard") == F.col("s.shard")),
    ).select("p.*", "shard_size", "quota")
    # The shard's words form equal blocks; a run of `rest` blocks from a seeded one wraps around its end.
    blocks = F.greatest(F.round(F.col("shard_size") / block_words).cast("long"), F.lit(1))
    quota = F.least("quota", most_repeats * F.col("n"))
    edge = lambda k: F.floor(k * F.col("shard_size") / F.col("n")).cast("long")
    within = lambda low, high: F.greatest(F.least("end", high) - F.greatest(F.col("end") - F.col("size"), low), F.lit(0))
    laid = joined.withColumn("n", blocks).withColumn("passes", F.floor(quota / F.col("n")).cast("long")).withColumn("rest", quota % F.col("n"))
    laid = laid.withColumn("first", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("n")))
    laid = laid.withColumn("low", edge(F.col("first"))).withColumn("high", edge(F.col("first") + F.col("rest")))
    taken = F.col("passes") * F.col("size") + within(F.col("low"), F.least("high", "shard_size")) + within(F.lit(0), F.col("high") - F.col("shard_size"))
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *row)
