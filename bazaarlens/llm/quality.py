"""Quality rules: plain counts per text, and divergence from its language.

A document's histograms of character classes and of common words are compared
with those of its language over the whole corpus by Jensen-Shannon distance.
Which words are common is learned from the corpus too, for every language that has
enough documents.  Histograms of few characters or words say little, so each
comparison has a minimum length under which it does not count against a document.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut, map_batches, words_of

SYMBOLS = "#*$%&|<>"
# Words that stand for a language, and their least share of its words in some part of the corpus.
COMMON_WORDS = 16
COMMON_SHARE = 0.005
WORD_NOISE = 1.5
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other")


def _class_table() -> np.ndarray:
    """Class number of each character below U+3000; all later ones count as other letters."""
    table = np.full(0x3000, CLASSES.index("other"), np.uint8)
    for code in range(0x3000):
        c, kind = chr(code), unicodedata.category(chr(code))
        name = "space" if c.isspace() else "symbol" if c in SYMBOLS else {"Ll": "lower", "Lu": "upper", "Nd": "digit"}.get(kind) or ("stop" if c in ".,;:'" else "symbol" if kind[0] in "PS" else "other")
        table[code] = CLASSES.index(name)
    return table


_TABLE = _class_table()
_BLANK = re.compile(r"[\x20\x09-\x0D]*")


def character_histogram(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(_TABLE[np.minimum(codes, len(_TABLE) - 1)], minlength=len(CLASSES))


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation at their ends or inside."""
    return re.sub(r"[.,;:!?]", " ", (text or "").lower()).split()


def common_word_histogram(words: list[str], common: dict[str, int]) -> list[int]:
    """Counts of the common words and, last, of all others."""
    found = np.bincount([i for i in map(common.get, words) if i is not None], minlength=COMMON_WORDS).tolist()
    return [*found, len(words) - sum(found)]


def common_words(texts: DataFrame, least_documents: int) -> dict[str, dict[str, int]]:
    """The numbered common words of each language with ``least_documents`` or more.

    Every part of the corpus counts all its words and reports those that make up
    ``COMMON_SHARE`` of a language there, so only few words leave a task.
    """

    def count(batch) -> list:
        words = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words[lang].update(plain_words(text))
        least = {lang: COMMON_SHARE * counts.total() for lang, counts in words.items()}
        found = [(lang, w, n) for lang, counts in words.items() for w, n in counts.items() if n >= least[lang]]
        return [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))]

    known = texts.where("lang is not null")
    large = known.groupBy("lang").count().where(F.col("count") >= least_documents)
    counted = map_batches(known.select("lang", "text"), count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    ranked = counted.join(large, "lang", "left_semi").withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    found: dict[str, dict[str, int]] = defaultdict(dict)
    for row in ranked.collect():
        found[row["lang"]][row["word"]] = row["place"] - 1
    return dict(found)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first included."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)[1:]
    again = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(again) + k] |= again
    return int(covered.sum())


def text_measures(text: str | None, common: dict[str, int]) -> list:
    text = text or ""
    words = words_of(text)
    lines = [x for x in text.split("\n") if not _BLANK.fullmatch(x)]
    histogram = character_histogram(text)
    return [
        len(words), sum(len(w.decode("utf-8", "surrogatepass")) for w in words) if not text.isascii() else sum(map(len, words)),
        sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_window_words(words),
        histogram.tolist(), common_word_histogram(plain_words(text), common),
    ]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between each row of counts in ``p`` and the counts ``q``."""
    p, q = p / np.maximum(p.sum(-1, keepdims=True), 1), q / max(q.sum(), 1)
    m = (p + q) / 2
    part = lambda a: np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(-1)
    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def divergence(batch: pa.RecordBatch, references: dict[str, dict[str, np.ndarray]]) -> np.ndarray:
    """Two rows: each document's distance from its language in characters and in common words; NaN without a reference."""
    langs = np.array([x if x in references else "" for x in batch.column("lang").to_pylist()])
    distances = np.full((len(HISTOGRAMS), len(langs)), np.nan)
    for k, column in enumerate(HISTOGRAMS):
        counts = np.array(batch.column(column).to_pylist(), float)
        for lang in {*langs.tolist()} & {*references}:
            distances[k, langs == lang] = jensen_shannon(counts[langs == lang], references[lang][column])
    return distances


# Columns of counts and how many each holds.
HISTOGRAMS = {"characters": len(CLASSES), "common": COMMON_WORDS + 1}


def learn_references(measured: DataFrame, langs: list[str]) -> dict[str, dict[str, np.ndarray]]:
    """The histograms of each language, summed over the half of its documents that are most like all of them.

    So junk and texts under a wrong language don't shift what counts as usual.
    """
    known = measured.where(F.col("lang").isin(*langs)).select("lang", *HISTOGRAMS)

    def summed(rows: DataFrame) -> dict[str, dict[str, np.ndarray]]:
        sums = [F.array(*(F.sum(F.col(c)[i]) for i in range(n))).alias(c) for c, n in HISTOGRAMS.items()]
        return {r["lang"]: {c: np.array(r[c]) for c in HISTOGRAMS} for r in rows.groupBy("lang").agg(*sums).collect()}

    first = summed(known)
    schema = "lang string, characters array<long>, common array<long>, distance double"
    placed = map_batches(known, lambda batch: [*(batch.column(c) for c in ("lang", *HISTOGRAMS)), divergence(batch, first).sum(axis=0)], schema)
    middle = placed.groupBy("lang").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    # One row for each language, as in the references themselves.
    return summed(placed.join(F.broadcast(middle), "lang").where("distance <= middle"))


def score_quality(
    docs: DataFrame,
    most_character_distance: float = 0.22,
    most_word_distance: float = 0.15,
    least_characters: int = 200,
    least_words: int = 100,
    least_documents: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per document: doc_id, counts, base_failed, character_distance, word_distance, kept.

    References are learned from all documents of a language.  Those in a language of
    fewer than ``least_documents``, or of none, are judged by the plain counts alone
    and have no distances.  Each row is judged by itself, also when rows repeat.  Null
    texts count as empty and fail the word minimum; an empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    common = common_words(texts, least_documents)

    def measure(batch) -> list:
        langs = batch.column("lang")
        held = [common.get(lang, {}) for lang in langs.to_pylist()]
        return [batch.column("doc_id"), langs, *map(list, zip(*map(text_measures, batch.column("text").to_pylist(), held)))]

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang string, {', '.join(f'{c} long' for c in counts)}, characters array<long>, common array<long>"
    measured = cut(map_batches(texts, measure, schema))
    references = learn_references(measured, [*common])

    def judge(batch) -> list:
        distances = divergence(batch, references)
        columns = {c: batch.column(c).to_numpy() for c in counts}
        failed = (columns["n_words"] < 50) | (100 * columns["n_repeat_words"] > 50 * columns["n_words"])
        size = np.array([sum(x) for x in batch.column("characters").to_pylist()])
        # Few words stray from any reference by chance, in proportion to 1 / sqrt(n).
        chance = WORD_NOISE / np.sqrt(np.maximum(columns["n_words"], 1))
        strange = (distances[0] > most_character_distance) & (size >= least_characters) | (distances[1] - chance > most_word_distance) & (columns["n_words"] >= least_words)
        return [batch.column("doc_id"), *columns.values(), failed, *(pa.array(d, from_pandas=True) for d in distances), ~failed & ~strange]

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, character_distance double, word_distance double, kept boolean"
    return map_batches(measured, judge, schema)
