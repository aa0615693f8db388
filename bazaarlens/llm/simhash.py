"""Near-duplicates by SimHash fingerprints within a few differing bits.

Fingerprints are embedded as the numbers of set bits in two-bit segments.  Two
fingerprints differ in at least as many bits as the Manhattan distance of their
embeddings, so a range join on the grid of embeddings finds every close pair:
of enough groups of segments, one differs by one bit at most, and its grid cells
are equal or neighbours.  The full fingerprints then decide exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut, map_batches, words_of
from bazaarlens.llm.components import connected_components

STEP = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text with A-Z lower-cased; 0 without words.

    A bit is set when more than half of the shingles' XXH64 hashes (seed 42) set
    it.  A text with fewer words than a shingle counts as one.
    """
    words = [w.lower() for w in words_of(text)] if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-shingle].tolist()]
    ends = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    ones, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(ends), STEP):
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(begins[k : k + STEP], ends[k : k + STEP])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def segment_counts(values: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, in the segment's own place."""
    low = np.uint64(0x5555555555555555)
    return (values & low) + ((values >> np.uint64(1)) & low)


def grid_cells(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells in which fingerprints look for partners: (cell, index of the fingerprint, whether it only visits).

    Each of ``distance // 2 + 1`` groups of segments is a grid of its own, as one
    of them holds at most one differing bit.  All stand in their own cell; those
    with an even number of set bits also visit the neighbour cells, where the
    others are odd.
    """
    groups = distance // 2 + 1
    edges = np.linspace(0, 32, groups + 1).astype(int)
    counts, cells, owners, visits = segment_counts(values), [], [], []
    every = np.arange(len(values))
    for g, (first, last) in enumerate(zip(edges, edges[1:])):
        mask = np.uint64(((1 << 2 * last) - 1) ^ ((1 << 2 * first) - 1))
        own, salt = counts & mask, np.uint64(g)
        named = lambda x: (x ^ (salt << np.uint64(62))) * np.uint64(0x9E3779B97F4A7C15) + salt
        even = np.bitwise_count(values & mask) % 2 == 0
        cells.append(named(own))
        owners.append(every)
        visits.append(np.zeros(len(values), bool))
        for segment in range(first, last):
            one, place = np.uint64(1 << 2 * segment), np.uint64(3 << 2 * segment)
            for moves, there in ((even & ((own & place) < 2 * one), own + one), (even & ((own & place) > 0), own - one)):
                cells.append(named(there[moves]))
                owners.append(every[moves])
                visits.append(np.ones(moves.sum(), bool))
    return np.concatenate(cells), np.concatenate(owners), np.concatenate(visits)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the pairs (a, b) connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(cells: np.ndarray, values: np.ndarray, visits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of equal cells that differ in few bits.

    Cells are sorted, residents first: each resident meets all that follow it in
    its cell, so visitors never meet each other.
    """
    at, step, found = np.flatnonzero(~visits), 1, []
    while True:
        at = at[at + step < len(cells)]
        at = at[cells[at] == cells[at + step]]
        if not len(at):
            break
        near = np.bitwise_count(values[at] ^ values[at + step]) <= distance
        found.append(np.stack([values[at[near]], values[at[near] + step]]))
        if sum(x.shape[1] for x in found) > 1_000_000:
            found = [np.stack(spanning_links(*np.concatenate(found, 1)))]
        step += 1
    if not found:
        return values[:0], values[:0]
    return spanning_links(*np.concatenate(found, 1))


def link_fingerprints(unique: DataFrame, distance: int, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``distance`` bits.

    Cells with more than ``block`` residents are split: their members are dealt
    into blocks, and each pair of blocks meets in a task of its own.  A task
    returns a spanning forest, never all pairs.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for k in range(0, len(values), STEP):
                cells, owners, visits = grid_cells(values[k : k + STEP], distance)
                yield pd.DataFrame({"cell": cells.view(np.int64), "fingerprint": values[k + owners].view(np.int64), "visits": visits})

    members = unique.select("fingerprint").mapInPandas(spread, "cell long, fingerprint long, visits boolean")
    crowded = members.where("not visits").groupBy("cell").count().where(F.col("count") > block).select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = members.join(crowded, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.hash("fingerprint"), "blocks"))
    # Every block meets each other block and itself.
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    met = dealt.select("cell", F.explode(meetings).alias("meeting"), "fingerprint", "visits").repartition("cell", "meeting").sortWithinPartitions("cell", "meeting", "visits")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows["cell"].to_numpy() * 1_000_003 + rows["meeting"].to_numpy()
            a, b = close_pairs(keys, rows["fingerprint"].to_numpy().view(np.uint64), rows["visits"].to_numpy(), distance)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["cell"] == rows["cell"].iloc[-1]) & (rows["meeting"] == rows["meeting"].iloc[-1])
            held = rows[last]  # it may go on in the next batch
            yield links(rows[~last])
        if held is not None:
            yield links(held)

    return met.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest id reachable over links.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def measure(batch) -> list:
        return [batch.column("doc_id"), np.array([fingerprint(x, shingle) for x in batch.column("text").to_pylist()], np.uint64).view(np.int64)]

    prints = cut(map_batches(texts, measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long"))
    unique = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(unique, distance)).withColumnRenamed("node", "fingerprint")
    rooted = unique.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
