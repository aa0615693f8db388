"""Ranked search against a plain version that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bazaarlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(rows, items, top: int) -> Counter:
    held = [Counter(terms(r[1])) for r in rows]
    sizes = [sum(h.values()) for h in held]
    documents, words = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for h in held for t in h)
    found = Counter()
    for item_id, text in items:
        scores = []
        for row, have, size in zip(rows, held, sizes):
            score = 0
            for t in terms(text):
                if t in have:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                    length = 100 - 25 + (25 * size * documents) // words
                    score += weight * ((1000000000 * have[t]) // (1000 * have[t] + 12 * length))
            if score > 0:
                scores.append((-score, row[0] is None, row[0]))
        found.update((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1))
    return found


def queries_from(rows, seed: int) -> list[tuple]:
    dice = random.Random(seed)
    texts = [r[1] for r in rows if r[1]]
    some = [" ".join(dice.choice(texts).split()[:40]) for _ in range(25)]
    return [*enumerate(some), (100, None), (101, "..."), (102, "no-such-term"), (None, "the THE the"), (103, "two words"), (103, "two words")]


def test_skipped_blocks_hold_no_better_document():
    """Many documents in one part, most of which the summaries rule out."""
    dice = np.random.default_rng(6)
    queries = search.Queries([" ".join(f"t{k}" for k in dice.integers(0, 60, 12)) for _ in range(10)])
    queries.weigh(3000, {k: int(n) for k, n in enumerate(dice.integers(1, 2000, len(queries.numbers)))})
    values = np.where(dice.random((3000, len(queries.numbers))) < 0.1, dice.integers(1, 400_000, (3000, len(queries.numbers))), 0).astype(float)
    best = search.Best(10, 5)
    for k in range(0, 3000, 1000):
        search.search_part(best, queries, values[k : k + 1000], values[k : k + 1000], np.arange(k, k + 1000))
    scores = (values @ queries.weights).astype(np.int64)
    expected = [(q, -scores[d, q], d) for q in range(10) for d in sorted(range(3000), key=lambda d: (-scores[d, q], d))[:5]]
    assert [tuple(r) for r in best.rows.T.tolist()] == expected
