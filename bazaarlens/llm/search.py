"""Exact ranked search over all documents, skipping blocks of posting lists by their summaries.

Terms are runs of letters and digits.  A document scores for each term of a query
by how often it holds the term, how long it is and how rare the term is; all
scores are integers, so reruns and other partitionings agree.

Documents are searched in parts.  In each part, every term of the queries has a
posting list, cut into blocks of similar documents.  A block's summary holds the
highest value that any of its documents reaches in each term, so no document of
the block can score more than the summary does.  Blocks whose summary stays below
a query's lowest kept score are skipped for that query; all others are scored in
full.  A query also passes over the lists of its commonest terms once these
alone can't reach its lowest kept score.  Nothing is left out by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut, map_batches

# Queries answered in one pass over the documents; their terms fit into every task.
QUERY_BLOCK = 256
# Documents in a block of a posting list, on average.
BLOCK = 32
# Cells of the table (documents x terms) that a part fills.
PART_CELLS = 16_000_000

# ASCII characters other than letters and digits part the terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class Queries:
    """The terms of some queries, numbered, and what each term weighs in each query."""

    def __init__(self, texts: list[str | None]) -> None:
        counts = [Counter(terms_of(t)) for t in texts]
        self.numbers = {term: k for k, term in enumerate(sorted(set().union(*counts)))}
        self.repeats = np.zeros((len(self.numbers), len(texts)))
        for query, held in enumerate(counts):
            for term, times in held.items():
                self.repeats[self.numbers[term], query] = times

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the weights from the number of documents and of those that hold each term."""
        rarity = [floor(1000 * log((2 * documents + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(self.numbers))]
        # Scores stay far below 2^53, so that doubles add them exactly.
        self.weights = self.repeats * np.array(rarity, float).reshape(-1, 1)
        self.asking = [np.flatnonzero(row) for row in self.weights]
        # Rare terms first: they raise the lowest kept scores quickly.
        self.order = np.argsort([-x for x in rarity], kind="stable").tolist()


class Best:
    """The highest-scoring documents of each query so far; of equal scores the smallest ids."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.lowest = top, np.ones(queries)
        self.rows = np.zeros((3, 0), np.int64)  # query, -score, id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, -score.astype(np.int64), ids])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        begins = np.searchsorted(rows[0], np.arange(len(self.lowest)))
        rank = np.arange(rows.shape[1]) - begins[rows[0]]
        self.rows = rows[:, rank < self.top]
        last = self.rows[:, rank[rank < self.top] == self.top - 1]
        self.lowest[last[0]] = -last[1]


def similar_blocks(outline: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order documents by similarity: (order, first place of each block).

    Every ``BLOCK``-th document is a centre; each document joins the most similar one.
    """
    centre = (outline @ outline[::BLOCK].T).argmax(axis=1)
    order = np.argsort(centre, kind="stable")
    return order, np.flatnonzero(np.append(True, np.diff(centre[order]) != 0))


def search_part(best: Best, queries: Queries, values: np.ndarray, outline: np.ndarray, ids: np.ndarray) -> None:
    """Score the documents of one part (rows of ``values``, one column a term) where their blocks may hold a better one."""
    by_term, holders = np.nonzero(values.T)
    edges = np.searchsorted(by_term, np.arange(values.shape[1] + 1))
    # Documents that hold an earlier term of a query were met in that term's list, so
    # those that a list adds score no more than the terms from there on can give.
    highest = queries.weights * values.max(axis=0).reshape(-1, 1)
    left = np.cumsum(highest[queries.order[::-1]], axis=0)[::-1]
    # Documents also stand in the lists of other terms that they share with a query.
    met = np.zeros((len(values), queries.weights.shape[1]), bool)
    for term, most in zip(queries.order, left):
        asking, posted = queries.asking[term], holders[edges[term] : edges[term + 1]]
        asking = asking[most[asking] >= best.lowest[asking]]
        if not len(asking) or not len(posted):
            continue
        columns = np.flatnonzero(queries.repeats[:, asking].any(axis=1))
        weights = queries.weights[np.ix_(columns, asking)]
        order, begins = similar_blocks(outline[posted])
        posted = posted[order]
        held = values[np.ix_(posted, columns)]
        summaries = np.maximum.reduceat(held, begins, axis=0)
        open_ = summaries @ weights >= best.lowest[asking]
        if not open_.any():
            continue
        block = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(posted))))
        scored = open_.any(axis=1)[block]
        scores = held[scored] @ weights
        row, column = np.nonzero(open_[block[scored]] & (scores >= best.lowest[asking]))
        found, query = posted[scored][row], asking[column]
        new = ~met[found, query]
        if new.any():
            met[found, query] = True
            best.add(query[new], scores[row[new], column[new]], ids[found[new]])


def _rank(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """(query, doc_id, score): each query's highest-scoring documents of every task."""
    spark = docs.sparkSession
    queries = Queries(texts)
    numbers = spark.sparkContext.broadcast(queries.numbers)

    def measure(batch) -> list:
        get, sizes, terms, times = numbers.value.get, [], [], []
        for text in batch.column("text").to_pylist():
            words = terms_of(text)
            known = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
            held, counts = np.unique(known[known >= 0], return_counts=True)
            sizes.append(len(words))
            terms.append(held)
            times.append(counts.astype(np.int32))
        lists = pa.list_(pa.int32())
        return [batch.column("doc_id"), sizes, pa.array(terms, lists), pa.array(times, lists)]

    measured = cut(map_batches(docs, measure, "doc_id long, size long, terms array<int>, times array<int>"))
    documents, words = measured.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    # At most one row for each term of the queries.
    holding = measured.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    queries.weigh(documents, {r["term"]: r["count"] for r in holding})
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        width = len(queries.numbers)
        best = Best(len(texts), top)
        # Similar documents have similar outlines: sums of their values with random signs.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (width, 16))
        rows = max(BLOCK, PART_CELLS // max(width, 1))
        for batch in batches:
            for k in range(0, len(batch), rows):
                part = batch[k : k + rows]
                row = np.repeat(np.arange(len(part)), part["terms"].map(len))
                terms, times = (np.concatenate([np.zeros(0, np.int64), *part[c]]).astype(np.int64) for c in ("terms", "times"))
                length = np.array([75 + 25 * n * documents // words for n in part["size"].tolist()] if words else [])
                values = np.zeros((len(part), width))
                values[row, terms] = 1_000_000_000 * times // (1000 * times + 12 * length[row]) if len(row) else 0
                search_part(best, queries, values, values @ signs, part["doc_id"].to_numpy())
        query, score, ids = best.rows
        yield pd.DataFrame({"query": query, "doc_id": ids, "score": -score})

    return measured.where("size > 0").mapInPandas(search, "query int, doc_id long, score long")


# Documents without an id come after all others of their score.
LAST_ID = 2**63 - 1


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents of each query: item_id, rank (from 1), doc_id, score.

    Equal scores go by the smallest id.  Only documents that share a term with the
    query are returned, so a query without terms has no rows, nor has any query
    when there are no documents.  Each row of ``queries`` is answered by itself,
    also when rows repeat, and each row of ``docs`` is a document.  Ids of
    documents are integers; null ones come last.  Null texts have no terms; other
    columns are ignored.

    Queries are read in blocks, each answered in one pass over all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    kind = asked.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    incoming = asked.toLocalIterator()
    while block := [*islice(incoming, QUERY_BLOCK)]:
        scored = _rank(texts, [r["text"] for r in block], top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = scored.withColumn("rank", place).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(block)], f"query int, item_id {kind}")
        found = found.union(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found.withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))
