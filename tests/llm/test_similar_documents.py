"""Near-duplicates by shared word shingles, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from bazaarlens.llm import minhash
from bazaarlens.llm.common import whole_groups


def plain_sets(rows, shingle: int) -> list[frozenset]:
    words = [(r[1] or "").encode().lower().split() for r in rows]
    return [frozenset(tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))) if w else frozenset() for w in words]


def plain_result(rows, shingle: int, percent: int) -> Counter:
    sets = plain_sets(rows, shingle)
    root = [*range(len(rows))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    smallest = {r: min((row[0] for row, x in zip(rows, root) if x == r and row[0] is not None), default=None) for r in root}
    return Counter((row[0], len(s), smallest[r], row[0] == smallest[r]) for row, s, r in zip(rows, sets, root))


def edited_copies(seed: int) -> list[tuple]:
    """Groups of made-up texts of which some are just similar enough and others just not."""
    dice = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    rows = []
    for size in (5, 30, 62, 70, 150, 600):
        base = [dice.choice(vocabulary) for _ in range(size)]
        for k in range(30):
            words = base.copy()
            for _ in range(k * size // 250 + k % 2):
                words[dice.randrange(size)] = dice.choice(vocabulary)
            rows.append((len(rows), " ".join(words), "en", "web"))
    return rows


def test_documents_stand_in_few_lists_however_many_values_they_share(spark):
    dice = np.random.default_rng(7)
    nodes = [(k, 400, np.sort(dice.choice(1000, minhash.RETAINED, replace=False)).tolist()) for k in range(200)]
    lists = minhash.inverted_lists(spark.createDataFrame(nodes, "node long, size long, sketch array<int>"), 80)
    assert 200 * 10 < lists.count() <= 200 * 16


@pytest.mark.parametrize("share", [0, 0.1, 0.4, 0.7, 1])
def test_similar_sets_meet_in_a_list(share):
    dice = np.random.default_rng(8)
    for size in (3, 6, 20, 45, 58, 64, 66, 72, 80, 200, 1000):
        for _ in range(40):
            union = np.sort(dice.choice(2**32 - 2, size, replace=False).astype(np.uint32))
            counts = np.where(dice.random(size) < share, dice.integers(300, 9000, size), 0)
            apart, side = dice.permutation(size) < size // 5, dice.random(size) < dice.random()
            met = []
            for held in (~apart | side, ~apart | ~side):
                sketch, seen = minhash.padded([union[held][: minhash.RETAINED]]), np.zeros((1, minhash.RETAINED), np.int64)
                seen[0, : min(held.sum(), minhash.RETAINED)] = counts[held][: minhash.RETAINED]
                met.append(sketch[minhash.chosen_values(sketch, np.array([held.sum()]), seen, 80)])
            assert np.intersect1d(*met).size


def test_rounded_values_keep_their_order():
    values = np.unique(np.append(np.arange(10_000), np.random.default_rng(9).integers(0, 2**32, 10_000))).astype(np.uint32)
    assert (np.diff(minhash.rounded(values).astype(int)) >= 0).all()
    assert minhash.rounded(values[-1:]) > 40_000


def test_similar_sets_share_enough_of_their_smallest_values():
    dice = np.random.default_rng(4)
    for size in (20, 100, 1000):
        for _ in range(200):
            union = np.sort(dice.choice(2**32 - 2, size, replace=False).astype(np.uint32))
            common = dice.permutation(size) < 0.81 * size
            side = dice.random(size) < 0.5
            sketches = np.full((2, minhash.RETAINED), minhash.NO_VALUE)
            for row, held in zip(sketches, (common | side, common | ~side)):
                least = union[held][: minhash.RETAINED]
                row[: len(least)] = least
            assert minhash.similar_sketches(sketches[:1], sketches[1:], 80).all()


def test_groups_are_not_cut_between_batches():
    keys = np.repeat(np.arange(40), np.random.default_rng(5).integers(1, 30, 40))
    table = pd.DataFrame({"key": keys, "number": np.arange(len(keys))})
    for size in (1, 7, 1000):
        parts = [*whole_groups((table[k : k + size] for k in range(0, len(table), size)), ["key"])]
        assert pd.concat(parts, ignore_index=True).equals(table)
        assert sum(p["key"].nunique() for p in parts) == 40
