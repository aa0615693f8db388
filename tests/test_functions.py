from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period, parse_day, parse_month
from bazaarlens.functions.numbers import is_clean_number, money_text, num, refund_money_text, round2


def test_num_reads_leading_numeric_prefix(spark):
    texts = ["12abc", " 3", "", "N/A", "1,299.00", "12.5 EUR", "-4.50", None, "abc", ".5", "+2", "1e3", "2.",
             "1.00000051", "-0.0000005"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", num("t").alias("n")).collect())
    want = {"12abc": "12", " 3": "3", "": "0", "N/A": "0", "1,299.00": "1", "12.5 EUR": "12.5", "-4.50": "-4.5",
            None: None, "abc": "0", ".5": "0.5", "+2": "2", "1e3": "1000", "2.": "2", "1.00000051": "1.000001",
            "-0.0000005": "-0.000001"}
    for text, value in want.items():
        assert got[text] == (None if value is None else Decimal(value)), text


def test_clean_number_test(spark):
    df = spark.createDataFrame([("12",), ("-4.50",), (" 2",), ("1,299.00",), ("",), ("12.",)], "t string")
    got = dict(df.select("t", is_clean_number("t")).collect())
    assert got == {"12": True, "-4.50": True, " 2": False, "1,299.00": False, "": False, "12.": False}


def test_round_half_even_and_money_text(spark):
    values = [0.125, 12.5, 12.0, 12345678.5, -5.0, 0.0, 1.005, 19.999, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", round2("v").alias("r"), money_text(round2("v")).alias("m"),
                     refund_money_text(round2("v")).alias("rm")).collect()
    got = {r.v: (r.r, r.m) for r in rows}
    assert got[0.125] == (0.12, "$0.12")
    assert got[12.5] == (12.5, "$12.5")
    assert got[12.0] == (12.0, "$12")
    assert got[12345678.5] == (12345678.5, "$12345678.5")
    assert got[-5.0] == (-5.0, "$-5")
    assert got[0.0] == (0.0, "$0")
    assert got[19.999] == (20.0, "$20")
    assert got[None] == (None, None)
    assert [r.rm for r in rows if r.v == 12.5] == ["-$12.5"]


def test_period_bounds_are_inclusive_to_next_midnight(spark):
    p = Period.of("2023-01-01", "2023-01-31")
    stamps = ["2022-12-31 23:59:59", "2023-01-01 00:00:00", "2023-02-01 00:00:00", "2023-02-01 00:00:01"]
    df = spark.createDataFrame([(s,) for s in stamps] + [(None,)], "s string").select(
        "s", F.col("s").cast("timestamp_ntz").alias("ts"))
    got = dict(df.select("s", p.contains("ts")).collect())
    assert got == {"2022-12-31 23:59:59": False, "2023-01-01 00:00:00": True, "2023-02-01 00:00:00": True,
                   "2023-02-01 00:00:01": False, None: False}
    assert Period().unbounded


def test_date_parsing():
    assert parse_day("2023-05-06") == dt.date(2023, 5, 6)
    assert parse_day("  ") is None and parse_day(None) is None
    with pytest.raises(ValueError):
        parse_day("05/06/2023")
    assert parse_month("2021-03") == dt.date(2021, 3, 1)
    with pytest.raises(ValueError):
        parse_month("March")


def plain_rule_num(text):
    """The leading-numeric-prefix rule written out in plain Python."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    if text is None:
        return None
    match = re.match(r"[ \t\n\r\f\v]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", text)
    if not match:
        return Decimal("0.000000")
    value = Decimal(match.group(1))
    if value != 0 and value.adjusted() >= 32:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return value.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def test_num_matches_the_plain_rule_on_random_texts(spark):
    import random
    import re

    rng = random.Random(7)
    alphabet = "0123456789" * 3 + "+-..eE ,xN/A\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    # exponents of three or more digits are outside any stored amount; large values are covered below
    texts = [t for t in texts if not re.search(r"[eE][+-]?[0-9]{3,}", t)]
    texts += ["5e99", "-1e40", "9" * 33, "1e31", "12e-9", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", num("t").alias("n")).collect()}
    for i, text in enumerate(texts):
        want = plain_rule_num(text)
        assert got[i] == want, (text, got[i], want)
