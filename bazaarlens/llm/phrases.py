"""Phrases whose words stand together more often than apart, from a weighted de Bruijn graph.

Nodes of the graph are pairs of neighbouring words; an edge leads from (a, b) to
(b, c) and weighs as much as "a b c" occurs.  Only edges are counted over the
corpus.  Shorter counts follow from them: a pair occurs as often as flow leaves
its node, if the pairs that end a piece of text have an edge to nowhere, and a
word as often as flow leaves all nodes that begin with it.  A node whose whole
flow goes to one other is compacted into that edge, which then counts for both.

Words go by 64-bit hashes that also cover the language, so that one graph holds
all languages.  Tasks add up edges before they exchange them, in packed arrays, so
a common phrase is one entry for each task at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.common import WordHashes, cut

# Words that a task adds up at a time, and bytes of text whose edges one group holds.
TASK_WORDS = 400_000
GROUP_BYTES = 4 << 20

# A byte that UTF-8 never uses marks the ends of pieces; A-Z are lower-cased.
END = b"\xff"
PIECE_BYTES = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()

PACKED = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("edges", pa.binary())])


def pieces_of(texts: list[str | None]) -> list[bytes]:
    """All words of the texts in order, with ``END`` after each piece."""
    joined = "\n".join([*(t or "" for t in texts), ""])
    return joined.encode("utf-8", "surrogatepass").translate(PIECE_BYTES).replace(END, b" \xff ").split()


def add_up(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort edges (rows: three words, count) and add up equal ones; also the place of each in the input."""
    order = np.lexsort(edges[2::-1])
    edges = edges[:, order]
    fresh = np.flatnonzero(np.append(True, (edges[:3, 1:] != edges[:3, :-1]).any(axis=0))[: edges.shape[1]])
    counts = np.add.reduceat(edges[3], fresh) if len(fresh) else edges[3]
    return np.concatenate([edges[:3, fresh], counts[None]]), order[fresh]


def flow(edges: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First edge and total count of each run of sorted edges that begin with the same ``words`` words."""
    first = np.flatnonzero(np.append(True, (edges[:words, 1:] != edges[:words, :-1]).any(axis=0))[: edges.shape[1]])
    return first, np.add.reduceat(edges[3], first) if len(first) else edges[3]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def slices(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each number."""
    order = np.argsort(numbers, kind="stable")
    found, begins = np.unique(numbers[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, begins[1:]))


def graph_of(words: list[bytes], hashes: WordHashes, lang: str, parts: int) -> Iterator[dict]:
    """The graph of some words of one language, packed for the parts that add up its edges and its words."""
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    found[found == hashes[END]] = 0
    found = np.append(found, np.zeros(2, np.uint64))
    first, second, third = found[:-2], found[1:-1], np.where(found[1:-1] == 0, np.uint64(0), found[2:])
    at = np.flatnonzero(first)
    edges, place = add_up(np.stack([first[at], second[at], third[at], np.ones(len(at), np.uint64)]))
    for part, some in slices(part_of(edges[0] ^ (edges[1] >> np.uint64(1)), parts)):
        yield {"part": part, "lang": lang, "words": None, "edges": edges[:, some].tobytes()}
    heads, counts = flow(edges, 1)
    for part, some in slices(part_of(edges[0, heads], parts)):
        names = b" ".join(words[at[place[k]]] for k in heads[some])
        yield {"part": part, "lang": lang, "words": names, "edges": np.stack([edges[0, heads[some]], counts[some]]).tobytes()}


# One table for all counts: length 0 has a language's words, 1 a word, 2 a pair, 3 an edge.
COUNTS = "length int, lang string, word string, first long, second long, third long, count long, alone boolean"


def count_part(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """What occurs ``least`` times or more among the packed edges and words of one part."""
    found = []

    def keep(length: int, columns: dict, counts: np.ndarray) -> None:
        frame = pd.DataFrame({"length": length, "lang": None, "word": None, "first": 0, "second": 0, "third": 0, "alone": False} | columns)
        found.append(frame.assign(count=counts.astype(np.int64)))

    ids = lambda edges, k: edges[k].view(np.int64)
    packed = [np.frombuffer(x, np.uint64).reshape(4, -1) for x in rows["edges"][rows["words"].isna()]]
    if packed:
        edges, _ = add_up(np.concatenate(packed, axis=1))
        heads, flows = flow(edges, 2)
        whole = np.repeat(flows, np.diff(np.append(heads, edges.shape[1])))
        often = (edges[3] >= least) & (edges[2] != 0)
        alone = (edges[3] == whole)[often]
        some = edges[:, often]
        keep(3, {"first": ids(some, 0), "second": ids(some, 1), "third": ids(some, 2), "alone": alone}, some[3])
        compacted = (edges[3, heads] == flows) & (edges[2, heads] != 0)
        open_ = (flows >= least) & (edges[1, heads] != 0) & ~compacted
        some = edges[:, heads[open_]]
        keep(2, {"first": ids(some, 0), "second": ids(some, 1)}, flows[open_])
    for lang, group in rows[rows["words"].notna()].groupby("lang"):
        names = np.array([w for x in group["words"] for w in x.split(b" ")], object)
        words = np.concatenate([np.frombuffer(x, np.uint64).reshape(2, -1) for x in group["edges"]], axis=1)
        hashes, place, which = np.unique(words[0], return_index=True, return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, which, words[1].astype(np.int64))
        keep(0, {"lang": [lang]}, counts.sum(keepdims=True))
        often = counts >= least
        keep(1, {"lang": lang, "word": [w.decode("utf-8", "replace") for w in names[place[often]]], "first": hashes[often].view(np.int64)}, counts[often])
    return pd.concat(found)[[c.split()[0] for c in COUNTS.split(", ")]]


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """Words, pairs and edges of the columns (lang, text) that occur ``least`` times or more, as ``COUNTS``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = {}, defaultdict(list)

        def flush() -> pa.RecordBatch:
            packed = [row for lang, words in held.items() for row in graph_of(words, hashes[lang], lang, parts)]
            held.clear()
            return pa.RecordBatch.from_pylist(packed, PACKED)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if lang not in hashes:
                    hashes[lang] = WordHashes(xxhash.xxh64_intdigest(lang), 100_000)
                held[lang] += pieces_of([text])
                if sum(map(len, held.values())) >= TASK_WORDS:
                    yield flush()
        yield flush()

    packed = texts.mapInArrow(count, "part int, lang string, words binary, edges binary")
    return cut(packed.groupBy("part").applyInPandas(lambda rows: count_part(rows, least), COUNTS))


def mine_phrases(docs: DataFrame, least: int = 10, contained: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of its language.  ``l`` and ``r`` count
    its two sides, cut where 1000000 * a * a / (l * r), rounded down, is lowest;
    that is its score.  Phrases never reach over punctuation or line ends.  Those
    that occur less than ``least`` times are left out, and pairs of which a longer
    phrase covers ``contained`` percent or more.

    A null language counts as ``und``.  Null and blank texts hold no phrases.
    Repeated rows count each time, an empty table gives no rows, and other columns
    are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    counts = phrase_counts(texts, least)
    sizes = counts.where("length = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    edges = counts.where("length = 3").select("first", "second", "third", F.col("count").alias("a"), "alone")
    open_pairs = counts.where("length = 2").select("first", "second", F.col("count").alias("a"))
    pairs = open_pairs.union(edges.where("alone").select("first", "second", "a"))

    word = lambda k, key: counts.where("length = 1").select(F.col("first").alias(key), F.col("word").alias(f"word{k}"), F.col("count").alias(f"n{k}"), F.col("lang").alias(f"lang{k}"))
    pair = lambda a, b, name: pairs.toDF(a, b, name)
    # An edge that covers enough of the pair it begins or ends with replaces it.
    longer = edges.select("first", "second", "a").union(edges.select("second", "third", "a")).groupBy("first", "second").agg(F.max("a").alias("longest"))
    twos = open_pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longest") < contained * F.col("a"), F.lit(True)))
    twos = twos.join(word(1, "first"), "first").join(word(2, "second"), "second").select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.array(F.struct(F.col("n1").alias("l"), F.col("n2").alias("r"))).alias("cuts")
    )
    threes = edges.join(pair("first", "second", "head"), ["first", "second"]).join(pair("second", "third", "tail"), ["second", "third"])
    threes = threes.join(word(1, "first"), "first").join(word(2, "second"), "second").join(word(3, "third"), "third").select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
        F.array(F.struct(F.col("n1").alias("l"), F.col("tail").alias("r")), F.struct(F.col("head").alias("l"), F.col("n3").alias("r"))).alias("cuts"),
    )
    exact = lambda c: c.cast("decimal(19,0)")
    score = lambda c: F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(F.col("a")) * exact(F.col("a"))), exact(c["l"]) * exact(c["r"]))
    scored = twos.union(threes).withColumn("cuts", F.transform("cuts", lambda c, k: F.struct(score(c).alias("score"), k.alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    best = scored.select("lang", "phrase", "a", F.array_min("cuts").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
