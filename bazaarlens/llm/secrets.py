"""Find secrets: known forms, and strings that pass a battery of randomness tests.

Everything here is built-in Spark functions.  Long unbroken strings are tested
against the alphabet of their likely encoding: chi-squared uniformity, runs and
serial correlation must all look random.  A last serial test asks the reverse,
whether plain text could look like this: the chance that letters follow each
other as in the words of the corpus bounds the p-value.  False-discovery control
over all strings of the corpus sets how small it must be for each length.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Whole runs are matched, so a least length inside the pattern drops exactly the short ones.
KNOWN_FORMS = (("assign", ASSIGN), ("access", r"AKIA[A-Z0-9]{16,}"), ("hex", r"[0-9a-f]{24,}"))
STRINGS = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings by the characters that occur: a string is tested against the first that has them all.
ENCODINGS = (
    ("[0-9a-fA-F]+", DIGITS + LOWER[:6]),
    ("[A-Z]+", UPPER),
    ("[a-z]+", LOWER),
    ("[A-Z2-7]+", UPPER + "234567"),
    ("[a-z2-7]+", LOWER + "234567"),
    ("[A-Z0-9]+", UPPER + DIGITS),
    ("[a-z0-9]+", LOWER + DIGITS),
    ("[A-Za-z]+", UPPER + LOWER),
    ("[1-9A-HJ-NP-Za-km-z]{64,}", "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"),
    ("[A-Za-z0-9]+", UPPER + LOWER + DIGITS),
    (".+", UPPER + LOWER + DIGITS + "+/"),
)
# Names such as sk_live_ stand before a key; what follows the last sign is then also tested by itself.
AFTER_NAME = "[A-Za-z0-9]{16,}$"
# Share of letters in plain text that may follow each other in any way, as in abbreviations.
ANY_LETTER = 0.05
# Squared test values that random strings exceed once in a thousand (three degrees of freedom).
LARGEST_DEVIATION = 16.27


def running_sums(numbers: Column) -> Column:
    """Sums of an array up to each element, by adding what lies 1, 2, 4, ... places before."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + F.lit(1.0))).cast("int"))
    add = lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2.0), k).cast("int")), F.lit(0)))
    return F.aggregate(steps, numbers, add)


def spans_of(text: str, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` in column ``text`` as (kind, start, end, value), in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    # A match ends after all texts between matches and all matches up to here.
    ends = running_sums(F.zip_with(between, found, lambda gap, value: F.coalesce(F.length(gap) + F.length(value), F.lit(0))))
    spans = F.zip_with(found, ends, lambda value, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def overlaps(span: Column, others: str) -> Column:
    """Whether a span shares characters with one of column ``others``, sorted and apart from each other."""
    steps = F.sequence(F.ceil(F.log2(F.size(others) + F.lit(1.0))).cast("int"), F.lit(0), F.lit(-1))
    # Binary search for how many of them begin before the span's end; the last of these ends last.
    further = lambda at, k: at + F.pow(F.lit(2.0), k).cast("int")
    begun = F.aggregate(steps, F.lit(0), lambda at, k: F.when(F.get(others, further(at, k) - 1)["start"] < span["end"], further(at, k)).otherwise(at))
    return F.coalesce(F.get(others, begun - 1)["end"] > span["start"], F.lit(False))


def letter_scores(texts: DataFrame) -> dict[str, float]:
    """Log odds of each letter after another (or a space, at a word's start): random letters against the words of ``texts``.

    Counts cover all words but the long strings that are to be judged.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z0-9+/_-]+")).alias("word")).where("length(word) between 1 and 19").groupBy("word").count()
    spaced = F.concat(F.lit(" "), F.regexp_replace("word", "[^a-z]", " "))
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substr(spaced, i, F.lit(2)))).alias("pair"), "count")
    counts = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}  # 27 x 27 pairs at most
    scores = {}
    for first in " " + LOWER:
        seen = [counts.get(first + c, 0) + 1 for c in LOWER]
        shares = [(1 - ANY_LETTER) * n / sum(seen) + ANY_LETTER / len(LOWER) for n in seen]
        scores |= {first + c: -log(share * len(LOWER)) for c, share in zip(LOWER, shares)}
    return scores


def plain_text_log_p(value: Column, scores: dict[str, float]) -> Column:
    """Power of ten that bounds the chance of plain text to look as random as ``value``.

    The bound is the likelihood ratio of plain to random letters.  Digits, signs
    and capitals after small letters begin a new word and tell nothing themselves,
    so words joined by them stay plain.
    """
    letters = LOWER + UPPER
    follows = lambda a, b: " " if a == " " or (a in LOWER and b in UPPER) else a.lower()
    table = [[0.0, *(scores[follows(a, b) + b.lower()] for b in letters)] for a in " " + letters]
    places = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(letters), c))
    steps = F.zip_with(F.concat(F.array(F.lit(0)), places), places, lambda a, b: a * len(table) + b)
    odds = F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(F.get(F.lit([x for row in table for x in row]), step), F.lit(0.0)))
    # Random hexadecimal digits have six letters to choose from.
    few = F.when(F.regexp_like(value, F.lit("^[0-9a-fA-F]+$")), F.regexp_count(value, F.lit("[a-fA-F]")) * log(len(LOWER) / 6)).otherwise(0.0)
    return F.greatest(F.least(F.ceil(-(odds + few) / log(10)), F.lit(0)), F.lit(-300)).cast("int")


def deviation(value: Column, alphabet: str) -> Column:
    """Sum of three squared test values that measures how far ``value`` is from random over ``alphabet``."""
    n, k = F.length(value).cast("double"), len(alphabet)
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    uniform = (k / n * squares - n - (k - 1)) / (2 * (k - 1)) ** 0.5
    halves = F.translate(value, alphabet, "L" * (k // 2) + "H" * (k - k // 2))
    runs = (F.regexp_count(halves, F.lit("L+|H+")) - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    places = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (k + 1) / 2)
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)
    follows = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda x, y: x * y)
    serial = total(follows) / F.greatest(total(F.transform(places, lambda x: x * x)), F.lit(1.0)) * F.sqrt(n)
    return F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial


def encoded_deviation(value: Column) -> Column:
    """How far ``value`` is from random over the alphabet of its likely encoding."""
    plain = F.when(F.regexp_like(value, F.lit("^[0-9a-fA-F]+$")), F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    return F.coalesce(*[F.when(F.regexp_like(value, F.lit(f"^{pattern}$")), deviation(plain, alphabet)) for pattern, alphabet in ENCODINGS])


def looks_random(value: Column) -> Column:
    """Whether a string, or what follows a name at its start, passes the randomness tests."""
    key = F.regexp_extract(value, AFTER_NAME, 0)
    return (encoded_deviation(value) <= LARGEST_DEVIATION) | ((F.length(key) > 0) & (F.length(key) < F.length(value)) & (encoded_deviation(key) <= LARGEST_DEVIATION))


def find_secrets(docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end) by start, then kind.

    Kinds are assign, access and hex for known forms, random for strings found by
    the tests alone, outside known forms.  At most ``false_share`` of the latter
    are expected to be plain text.  What plain text looks like is learned from the
    words of ``docs``, so a table of few words gives few random spans.  Null and
    empty texts have no spans, an empty table gives no rows, repeated rows are
    judged one by one, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long_enough = lambda s: (s["kind"] != "assign") | (F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    found = texts.select(
        "doc_id",
        *[F.filter(spans_of("text", kind, pattern), long_enough).alias(kind) for kind, pattern in KNOWN_FORMS],
        spans_of("text", "random", STRINGS).alias("strings"),
    )
    # Longer strings show more: each doubling of the length is judged by itself.
    size = lambda s: F.floor(F.log2(F.length(s["value"]).cast("double"))).cast("int")
    known = [kind for kind, _ in KNOWN_FORMS]
    is_known = lambda s: reduce(Column.__or__, [overlaps(s, kind) for kind in known])
    scores = letter_scores(texts)
    rated = found.withColumn("strings", F.transform("strings", lambda s: F.struct(s["start"], s["end"], s["value"], size(s).alias("size"), plain_text_log_p(s["value"], scores).alias("log_p"))))
    tested = cut(rated.select(
        "doc_id", F.transform(F.concat(*known), lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("known"),
        F.transform("strings", lambda s: F.struct(s["size"], s["log_p"])).alias("all"),
        F.transform(F.filter("strings", lambda s: (s["log_p"] < 0) & ~is_known(s) & looks_random(s["value"])), lambda s: F.struct(F.lit("random").alias("kind"), s["start"], s["end"], s["size"], s["log_p"])).alias("random"),
    ))
    # Benjamini-Hochberg on powers of ten: the largest p whose count of strings keeps the false share.
    counts = tested.select(F.explode("all").alias("s")).groupBy("s.size", "s.log_p").count()
    below = "sum(count) over (partition by size order by log_p)"
    limits = counts.selectExpr("size", "log_p", f"{below} as at_most", "sum(count) over (partition by size) as strings")
    limits = limits.where(F.pow(F.lit(10.0), F.col("log_p")) * F.col("strings") <= false_share * F.col("at_most")).groupBy("size").agg(F.max("log_p").alias("limit"))
    # One limit at most for each doubling of the length, of which there are a few dozen.
    passed = [F.lit(x) for r in limits.collect() for x in (r["size"], r["limit"])]
    limit = lambda s: F.coalesce(F.element_at(F.create_map(*passed), s["size"]), F.lit(-1000)) if passed else F.lit(-1000)
    chosen = F.filter("random", lambda s: s["log_p"] <= limit(s))
    spans = F.concat("known", F.transform(chosen, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "random"))), kind)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s["kind"]).alias("rank"), s["end"], s["kind"])))
    return tested.select("doc_id", F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
