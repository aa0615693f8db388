"""Near-duplicates by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is the smallest of
its values.  Documents are similar when enough of their shingles agree, and then
so do, but for a probability of ``MISS``, enough of the smallest values of their
union.  That gives three steps, each on what the one before left over:

1. Inverted lists.  Each retained value lists its documents.  As similar
   documents share many values, each needs to stand only in the lists of its
   first few, passing over values that are common in the whole table.
2. Within a list, the union of two sketches estimates the similarity.
3. Documents joined by estimates meet with all their shingles, which decide.

Only spanning links leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import CompactFilter, WordHashes, cut, lower_words_of, map_batches, whole_groups
from bazaarlens.llm.components import connected_components

# Values that a sketch retains.
RETAINED = 64
# Largest probability that a link is missed because two sketches happen to disagree.
MISS = 1e-9
# A value that more sketches retain is common.
COMMON = 250
# Members of an inverted list, and shingles of a group of candidates, that a task holds at a time.
LIST_BLOCK = 4096
SHINGLE_BLOCK = 1_000_000

NO_VALUE = np.uint32(2**32 - 1)


def shingle_set(words: list[bytes], shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; fewer words than a shingle count as one."""
    if not words:
        return np.zeros(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(shingle, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ found[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def least_shared(percent: int, retained: int = RETAINED) -> int:
    """How many of the union's ``retained`` smallest values two similar sets share.

    They share fewer with a probability of ``MISS`` at most for all numbers up to ``RETAINED`` together.
    """
    share, total, k = percent / 100, 0.0, 0
    while True:
        total += comb(retained, k) * share**k * (1 - share) ** (retained - k)
        if total > MISS / RETAINED:
            return k
        k += 1


def padded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as the rows of a table, filled up with ``NO_VALUE``."""
    table = np.full((len(sketches), RETAINED), NO_VALUE)
    for row, values in zip(table, sketches):
        row[: len(values)] = values
    return table


def rounded(values: np.ndarray) -> np.ndarray:
    """32-bit values in 16 bits: the 12 leading digits and their place, which keeps the order.

    Values that become equal can only make two sketches look more similar.
    """
    places = np.maximum(np.frexp(values.astype(np.float64))[1] - 12, 0).astype(np.uint32)
    return (places * np.uint32(2048) + (values >> places)).astype(np.uint16)


def chosen_values(sketches: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Which values of each sketch to list it under, so that similar sets meet in a list.

    ``counts`` says how many sketches retain a value if it is common, else 0.
    Of two similar sets either both fit into their sketches or both have at least
    ``percent`` of ``RETAINED`` shingles; each case has a rule, and sets between
    follow both.
    """
    place = np.arange(RETAINED)
    held = np.minimum(sizes, RETAINED)[:, None]
    real, common = place < held, counts > 0
    rarity = np.argsort(np.argsort(np.where(real, counts, np.iinfo(np.int64).max), axis=1, kind="stable"), axis=1)
    # Whole sets share ``percent`` of either, so one of these rarest values.
    whole = (sizes <= RETAINED)[:, None] & (rarity <= held + (-percent * held // 100))
    # Go on until the first values hold fewer common ones than similar sets share of them:
    # then they share another, too.  Where that never happens, the rarest are left.
    least = np.array([least_shared(percent, k + 1) for k in place])
    enough = np.cumsum(common & real, axis=1) < least
    first = ~common & (place <= enough.argmax(axis=1)[:, None])
    large = (100 * sizes >= percent * RETAINED)[:, None] & np.where(enough.any(axis=1)[:, None], first, rarity <= held - least[-1])
    return real & (whole | large)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` names each item's group by its smallest item; join the groups of ``a`` and ``b``."""
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        root = new
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def similar_sketches(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether each row of ``a`` and ``b`` may belong to similar sets, by the smallest values of their union.

    Below ``RETAINED`` values the union is complete and the answer exact, but for rounded values.
    """
    values = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = values != NO_VALUE
    again = np.zeros(values.shape, bool)
    again[:, 1:] = (values[:, 1:] == values[:, :-1]) & real[:, 1:]
    number = np.cumsum(real & ~again, axis=1)
    size = np.minimum(number[:, -1], a.shape[1])
    shared = (again & (number <= size[:, None])).sum(axis=1)
    return np.where(size < a.shape[1], 100 * shared >= percent * size, shared >= least_shared(percent, a.shape[1]))


def links_by_estimate(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join all members of inverted lists whose sketches may belong to similar sets."""
    lists = rows["value"].to_numpy(np.int64) * 1_000_003 + rows["meeting"].to_numpy()
    nodes, first, place = np.unique(rows["node"].to_numpy(), return_index=True, return_inverse=True)
    sizes = rows["size"].to_numpy()[first]
    sketches = padded([np.frombuffer(marks, np.uint16) for marks in rows["marks"].iloc[first]])
    root, at, step, found = np.arange(len(nodes)), np.arange(len(rows)), 1, []
    while True:
        at = at[at + step < len(rows)]
        at = at[lists[at] == lists[at + step]]
        if not len(at):
            break
        a, b = place[at], place[at + step]
        least, most = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        asked = (root[a] != root[b]) & (100 * least >= percent * most)
        pairs = np.unique(np.stack([a[asked], b[asked]], 1), axis=0)
        for k in range(0, len(pairs), LIST_BLOCK):
            a, b = pairs[k : k + LIST_BLOCK].T
            near = similar_sketches(sketches[a], sketches[b], percent)
            found.append(np.stack([nodes[a[near]], nodes[b[near]]], 1))
            root = merge(root, a[near], b[near])
        step += 1
    return pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *found]), columns=["a", "b"])


def similar_sets(sets: list[np.ndarray], percent: int, together: int = 16) -> np.ndarray:
    """For each set the smallest index among those it is linked to, directly or over others.

    Sets are compared with all others a few at a time.  Those in the largest group
    so far wait: each link out of it is also found from its other end.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.append(0, np.cumsum(sizes)[:-1])
    root, open_ = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        largest = np.bincount(root).argmax()
        asked = np.flatnonzero(open_ & (root != largest))[:together]
        if not len(asked):
            return root
        held = np.zeros((codes.max() + 1, len(asked)), np.uint8)
        for k, i in enumerate(asked):
            held[codes[begins[i] : begins[i] + sizes[i]], k] = 1
        shared = np.add.reduceat(held[codes], begins, axis=0, dtype=np.int64)
        other, which = np.nonzero(100 * shared >= percent * (sizes[:, None] + sizes[asked] - shared))
        root = merge(root, other, asked[which])
        open_[asked] = False


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the ``node`` rows of a group into its number of ``blocks``; every two blocks of a group have a ``meeting``."""
    own = F.pmod(F.hash("node"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return members.withColumn("meeting", F.explode(meetings)).drop("blocks")


def inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """(value, meeting, node): the sketches in lists of which similar ones have one in common; lists of one are left out."""
    common = nodes.select(F.explode("sketch").alias("value")).groupBy("value").count().where(F.col("count") > COMMON).toPandas().sort_values("value")
    # Ends with a value that no sketch holds, so that every search finds a place.
    table = nodes.sparkSession.sparkContext.broadcast((np.append(common["value"].to_numpy(np.int64), 2**32), np.append(common["count"].to_numpy(np.int64), 0)))

    def choose(batch) -> list:
        sketches = padded([np.array(x, np.int32).view(np.uint32) for x in batch.column("sketch").to_pylist()])
        values, numbers = table.value
        signed = sketches.view(np.int32).astype(np.int64)
        at = np.searchsorted(values, signed)
        counts = np.where(values[at] == signed, numbers[at], 0)
        row, place = np.nonzero(chosen_values(sketches, batch.column("size").to_numpy(), counts, percent))
        return [signed[row, place].astype(np.int32), batch.column("node").to_numpy()[row], (-(-counts[row, place] // LIST_BLOCK)).astype(np.int32)]

    listed = cut(map_batches(nodes.select("node", "size", "sketch"), choose, "value int, node long, blocks int"))
    rare = listed.where("blocks = 0")
    several = rare.join(rare.groupBy("value").count().where("count > 1"), "value", "left_semi").withColumn("blocks", F.lit(1))
    return in_blocks(several.union(listed.where("blocks > 0")))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Texts with A-Z lower-cased are sets of distinct word shingles; two are linked
    when they share at least ``percent`` of the shingles in either.
    ``component_id`` is the smallest id reachable over links.  The document of
    that id is kept; rows that share it are all kept.  Null and blank texts have
    no shingles and are linked with nothing, not even each other.  Rows without an
    id are kept when no linked document has one.  An empty table gives no rows;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_mark = lambda column: F.xxhash64(column).cast("string").cast("binary")
    hashes = WordHashes()

    def sets_of(batch) -> list[np.ndarray]:
        return [shingle_set(lower_words_of(x), shingle, hashes) for x in batch.column("text").to_pylist()]

    def measure(batch) -> list:
        sets = sets_of(batch)
        names = pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
        sketches = pa.array([(s[:RETAINED] >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets], pa.list_(pa.int32()))
        return [batch.column("doc_id"), [len(s) for s in sets], names, sketches]

    def mark(batch) -> list:
        return [batch.column("node"), batch.column("size"), [rounded(np.array(x, np.int32).view(np.uint32)).tobytes() for x in batch.column("sketch").to_pylist()]]

    kind = texts.schema["doc_id"].dataType.simpleString()
    measured = cut(map_batches(texts, measure, f"doc_id {kind}, n_shingles long, name binary, sketch array<int>"))

    # Documents with equal sets are one node.
    nodes = cut(measured.where("n_shingles > 0").groupBy("name").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    ).withColumn("node", F.monotonically_increasing_id()))
    marked = map_batches(nodes.select("node", "size", "sketch"), mark, "node long, size long, marks binary")
    met = inverted_lists(nodes, percent).join(marked, "node").repartition("value", "meeting").sortWithinPartitions("value", "meeting", "size")

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["value", "meeting"]):
            yield links_by_estimate(rows, percent)

    groups = connected_components(met.mapInPandas(estimate, "a long, b long"))

    # One document of each node brings the full set.
    wanted = cut(nodes.join(groups.withColumnRenamed("root", "group"), "node").select("name", "node", "size", "group", F.concat("name", id_mark("first_id")).alias("bearer")))
    bearers = CompactFilter(wanted, "bearer", sparse=64)

    def full_sets(batch) -> list:
        sets = [s.tobytes() for s in sets_of(batch)]
        names = [xxhash.xxh3_128_digest(s) for s in sets]
        some = np.flatnonzero(bearers.passes([name + mark for name, mark in zip(names, batch.column("mark").to_pylist())]))
        return [pa.array([names[k] for k in some], pa.binary()), pa.array([sets[k] for k in some], pa.binary())]

    sets = map_batches(texts.select("text", id_mark("doc_id").alias("mark")), full_sets, "name binary, shingles binary").groupBy("name").agg(F.first("shingles").alias("shingles"))
    blocks = wanted.groupBy("group").agg(F.ceil(F.sum("size") / SHINGLE_BLOCK).cast("int").alias("blocks"))
    candidates = in_blocks(wanted.select("name", "node", "group").join(blocks, "group")).join(sets, "name").repartition("group", "meeting").sortWithinPartitions("group", "meeting")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["group", "meeting"]):
            for _, group in rows.groupby(["group", "meeting"], sort=False):
                nodes = group["node"].to_numpy()
                root = similar_sets([np.frombuffer(x, np.uint64) for x in group["shingles"]], percent)
                linked = root != np.arange(len(root))
                yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    links = candidates.select("group", "meeting", "node", "shingles").mapInPandas(verify, "a long, b long")
    rooted = nodes.select("node", "name", "copies", "first_id").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    # A table of its own, so that Spark can split the rows of a large group in the last join.
    named = cut(rooted.join(smallest, "root").select("name", "component_id", F.lit(True).alias("grouped")))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return measured.select("doc_id", "n_shingles", "name").join(named, "name", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
