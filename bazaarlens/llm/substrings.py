"""Remove passages that repeat across documents, found by recompression.

Texts are compressed in rounds.  Each round names pairs of neighbouring symbols
by a hash of what they stand for, and merges those whose left symbol falls into
one half of all names and whose right symbol into the other.  Equal symbols never
merge, so runs of one symbol stay as they are: a name for a whole run would leave
passages inside it without a border.  Names depend on content alone, so all tasks
give equal passages the same symbols inside, without exchanging names.  After the
last round, every passage of the wanted length holds a symbol border with enough of
the passage on both sides.  A border is named by the words next to it.  Border names
that two documents share reveal candidates; the names of whole windows, sent only
for these, verify them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import map_batches, words_of

WINDOW = 13
# Longest symbol, in words, after each round.  A border after round r depends on
# 2 ** (r - 1) words on either side: 4 after the last.  That leaves 6 places for a
# border inside a window, so symbols of at most 6 words put one there.
LONGEST = (2, 4, 6)
REACH = 4
LAST_ID = (1 << 63) - 1


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name pairs of 64-bit names."""
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def span_names(words: np.ndarray, size: int) -> np.ndarray:
    """Names of all runs of ``size`` words, built by doubling."""
    known, names, out, done = 1, words, None, 0
    while True:
        if size & known:
            out = names if out is None else mix(names[: len(out) - known], out[known:])
            done += known
        if done == size:
            return out
        names, known = mix(names[:-known], names[known:]), 2 * known


def borders(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Where symbols begin inside texts after all rounds; ``owners`` holds the text of each word."""
    begins, names = np.arange(len(words)), words
    for turn, longest in enumerate(LONGEST):
        left = (names >> np.uint64(7 * turn + 3)) & np.uint64(1) == 1
        sizes = np.diff(np.append(begins, len(words)))
        merges = left[:-1] & ~left[1:] & (sizes[:-1] + sizes[1:] <= longest) & (owners[begins[:-1]] == owners[begins[1:]])
        at = np.flatnonzero(merges)
        names = names.copy()
        names[at] = mix(names[at], names[at + 1])
        stay = np.append(True, ~merges)[: len(begins)]
        begins, names = begins[stay], names[stay]
    return begins[1:][owners[begins[1:]] == owners[begins[1:] - 1]]


class Texts:
    """The words of a batch of texts, laid end to end."""

    def __init__(self, ids: np.ndarray, texts: list[str | None]):
        self.words = [words_of(x) for x in texts]
        sizes = np.array([len(x) for x in self.words], np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.sizes, self.ids = sizes, ids
        self.names = np.fromiter((xxhash.xxh64_intdigest(w) for x in self.words for w in x), np.uint64, int(sizes.sum()))
        self.owners = np.repeat(np.arange(len(sizes)), sizes)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of borders with REACH words of their text on both sides, and the names of these words."""
        if len(self.names) < 2 * REACH:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        places = borders(self.names, self.owners)
        owner = self.owners[places]
        inner = (places - self.begins[owner] >= REACH) & (self.begins[owner] + self.sizes[owner] - places >= REACH)
        places = places[inner]
        return places, span_names(self.names, 2 * REACH)[places - REACH]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Beginnings of all windows within one text, and their names."""
        if len(self.names) < WINDOW:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        names = span_names(self.names, WINDOW)
        at = np.flatnonzero(self.owners[: len(names)] == self.owners[WINDOW - 1 :])
        return at, names[at]


QUESTIONS = "bucket int, settled boolean, ids binary, names binary"


def pack(ids: np.ndarray, names: np.ndarray, buckets: int, one_sided: bool) -> Iterator[dict]:
    """Pack (document, name) entries for each bucket of names.

    Of entries that share a name within this batch only the smallest document's
    asks the other tasks; the rest are settled here.  That keeps common passages
    from piling up in one bucket.  With ``one_sided`` only larger documents count
    as repeats, else all of them.
    """
    order = np.lexsort((ids, names))
    ids, names = ids[order], names[order]
    fresh = np.append(True, (names[1:] != names[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
    ids, names = ids[fresh], names[fresh]
    first = np.append(True, names[1:] != names[:-1])[: len(ids)]
    shared = ~first if one_sided else ~first | np.append(~first[1:], False)[: len(ids)]
    numbers = ((names >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    for settled, picked in ((False, first), (True, shared)):
        for bucket, *entries in by_part(numbers[picked], ids[picked], names[picked]):
            yield {"bucket": bucket, "settled": settled, "ids": entries[0], "names": entries[1]}


def by_part(parts: np.ndarray, ids: np.ndarray, names: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The entries of each part as bytes, by document: equal ids in a row compress to almost nothing."""
    order = np.lexsort((ids, parts))
    parts, ids, names = parts[order], ids[order], names[order]
    found, begins = np.unique(parts, return_index=True)
    for part, a, b in zip(found.tolist(), begins, [*begins[1:], len(parts)]):
        yield part, ids[a:b].tobytes(), names[a:b].tobytes()


def answer(questions: DataFrame, buckets: int, one_sided: bool) -> DataFrame:
    """(doc_id, names) of the names that another document holds too, or a smaller one if ``one_sided``.

    Answers travel back packed for parts of the documents, as a document's names
    lie in many buckets.
    """

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda column, kind, settled: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in rows[column][rows["settled"] == settled])])
        ids, names = read("ids", np.int64, False), read("names", np.uint64, False)
        order = np.lexsort((ids, names))
        ids, names = ids[order], names[order]
        begins = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        counts = np.diff(np.append(begins, len(names)))
        lowest, highest = np.repeat(ids[begins], counts), np.repeat(ids[begins + counts - 1], counts)
        repeats = ids > lowest if one_sided else lowest != highest
        ids, names = np.append(ids[repeats], read("ids", np.int64, True)), np.append(names[repeats], read("names", np.uint64, True))
        return pd.DataFrame(by_part(ids % buckets, ids, names), columns=["part", "ids", "names"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        return pd.DataFrame(by_part(ids, ids, np.frombuffer(b"".join(rows["names"]), np.uint64)), columns=["doc_id", "ids", "names"])[["doc_id", "names"]]

    found = questions.groupBy("bucket").applyInPandas(meet, "part int, ids binary, names binary")
    return found.groupBy("part").applyInPandas(gather, "doc_id long, names binary")


def _packed(ids: np.ndarray, names: np.ndarray, buckets: int, one_sided: bool) -> list:
    rows = [*pack(ids, names, buckets, one_sided)]
    return [pa.array([r[c] for r in rows], kind) for c, kind in (("bucket", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("names", pa.binary()))]


def _batch_texts(batch) -> Texts:
    return Texts(batch.column("doc_id").to_numpy(), batch.column("text").to_pylist())


def _marked(texts: Texts, batch, places: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which entries have a name that was listed for their document."""
    lists = [np.frombuffer(x or b"", np.uint64) for x in batch.column("names").to_pylist()]
    owners = texts.owners[places]
    edges = np.searchsorted(owners, np.arange(len(lists) + 1))
    hit = np.zeros(len(places), bool)
    for k, listed in enumerate(lists):
        if len(listed):
            part = slice(edges[k], edges[k + 1])
            hit[part] = np.isin(names[part], listed)
    return hit


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (kept words joined by spaces).

    A word goes when it lies in a window of 13 words whose words also stand in a
    document with a smaller id.  Ids are integers; rows without one come last.
    Rows that share an id count as one document.  Null and short texts lose
    nothing.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col(text_col).alias("text"))

    def ask_anchors(batch) -> list:
        found = _batch_texts(batch)
        places, names = found.anchors()
        return _packed(found.ids[found.owners[places]], names, buckets, False)

    candidates = answer(map_batches(texts, ask_anchors, QUESTIONS), buckets, False)

    def ask_windows(batch) -> list:
        found = _batch_texts(batch)
        places, names = found.anchors()
        marked = _marked(found, batch, places, names)
        # A window can repeat only if all borders well inside it are shared.
        unshared = np.zeros(len(found.names) + 1, np.int64)
        unshared[places[~marked] + 1] = 1
        before = np.cumsum(unshared)
        at, windows = found.windows()
        open_ = before[at + WINDOW - REACH + 1] == before[at + REACH]
        return _packed(found.ids[found.owners[at[open_]]], windows[open_], buckets, True)

    repeated = answer(map_batches(texts.join(candidates, "doc_id"), ask_windows, QUESTIONS), buckets, True)

    def remove(batch) -> list:
        found = _batch_texts(batch)
        at, windows = found.windows()
        hit = at[_marked(found, batch, at, windows)]
        change = np.zeros(len(found.names) + 1, np.int64)
        np.add.at(change, hit, 1)
        np.add.at(change, hit + WINDOW, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept, removed = [], []
        for words, begin, size in zip(found.words, found.begins, found.sizes):
            mask = keep[begin : begin + size]
            removed.append(int(size - mask.sum()))
            kept.append(b" ".join(words if not removed[-1] else [w for w, k in zip(words, mask.tolist()) if k]).decode("utf-8", "replace"))
        return [batch.column("doc_id"), found.sizes, removed, kept]

    cleaned = map_batches(texts.join(repeated, "doc_id", "left"), remove, "doc_id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))
