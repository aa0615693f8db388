"""The one-pass attribute widening against a brute-force chain of lookups."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from bazaarlens.operators.eav import Link, attribute_bags, attribute_sets, expand_counts, explode_chain

KEYS = ["a", "b", "c", "d"]


def random_meta(seed: int, entities: int = 60):
    rng = random.Random(seed)
    rows = []
    for e in range(entities):
        for key in KEYS:
            for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3])):
                value = rng.choice(["1", "2", None, "", " 2", "x"])
                rows.append((e, key, value))
                if rng.random() < 0.2:
                    rows.append((e, key, value))  # an exact repeat
    rows.append((999, "zz", "ignored"))
    rng.shuffle(rows)
    return rows


def brute_force(rows, chain, distinct: bool):
    """Literal left-join chain: each key joins on the previous key's entity (missing -> NULL)."""
    by = {}
    for e, k, v in rows:
        by.setdefault((e, k), []).append(v)
    out = []
    for e in sorted({r[0] for r in rows}):
        for d in by.get((e, chain[0]), []):
            partial = [((d,), True)]
            for key in chain[1:]:
                nxt = []
                for vals, present in partial:
                    found = by.get((e, key), []) if present else []
                    if found:
                        nxt += [(vals + (v,), True) for v in found]
                    else:
                        nxt.append((vals + (None,), False))
                partial = nxt
            out += [(e,) + vals for vals, _ in partial]
    return Counter(set(out)) if distinct else Counter(out)


def test_chain_matches_brute_force(spark):
    for seed in range(3):
        rows = random_meta(seed)
        meta = spark.createDataFrame(rows, "e bigint, meta_key string, meta_value string").repartition(3)
        links = [Link(k, k) for k in KEYS]
        bags = explode_chain(attribute_bags(meta, "e", KEYS), links, weighted=True)
        got_bag = Counter(tuple(r) for r in expand_counts(bags, chunk=2).select("e", *KEYS).collect())
        assert got_bag == brute_force(rows, KEYS, distinct=False)
        sets = explode_chain(attribute_sets(meta, "e", KEYS), links)
        got_set = Counter(tuple(r) for r in sets.select("e", *KEYS).distinct().collect())
        assert got_set == brute_force(rows, KEYS, distinct=True)


def test_gate_turns_a_link_off(spark):
    meta = spark.createDataFrame(
        [(1, "a", "p"), (1, "b", "q"), (2, "a", "r"), (2, "b", "s")], "e bigint, meta_key string, meta_value string"
    )
    links = [Link("a", "a"), Link("b", "b", gate=F.col("e") == 1)]
    got = sorted(tuple(r) for r in explode_chain(attribute_sets(meta, "e", ["a", "b"]), links).collect())
    assert got == [(1, "p", "q"), (2, "r", None)]


def test_large_copy_counts_expand_exactly(spark):
    df = spark.createDataFrame([("x", 10000), ("y", 3), ("z", 0)], "k string, weight bigint")
    got = dict(expand_counts(df, chunk=64).groupBy("k").count().collect())
    assert got == {"x": 10000, "y": 3}


def test_large_copy_counts_are_spread_over_tasks(spark):
    df = spark.createDataFrame([("hot", 200000)], "k string, weight bigint")
    expanded = expand_counts(df, chunk=1000)
    per_task = [n for n in expanded.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert sum(per_task) == 200000
    assert len(per_task) > 1 and max(per_task) < 200000
