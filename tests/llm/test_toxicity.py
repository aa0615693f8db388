"""Toxicity grades on held-out documents, with invented insults."""

from __future__ import annotations

import random

import numpy as np

from bazaarlens.llm import toxicity


def made_up(n: int, seed: int) -> list[tuple]:
    dice = random.Random(seed)
    plain = ["".join(dice.choice("aeioulnrst") for _ in range(dice.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        words = [dice.choice(plain) for _ in range(dice.randint(20, 150))]
        toxic = i % 5 == 0
        for _ in range(dice.randint(1, 8) if toxic else 0):
            words[dice.randrange(len(words))] = dice.choice(["grobnik", "Zwackelhaft", "zwackelt,", "mufflub!"])
        rows.append((i, " ".join(words), "en", "web", int(toxic)))
    return rows


def test_more_than_two_grades():
    dice = np.random.default_rng(2)
    features = dice.normal(size=(4000, 3))
    score = features @ [2.0, -1.0, 0.0] + dice.logistic(size=4000)
    weights, cuts = toxicity.fit_thresholds(features, np.digitize(score, [-1.0, 0.5, 2.0]))
    assert np.allclose(weights, [2, -1, 0], atol=0.2) and np.allclose(cuts, [-1, 0.5, 2], atol=0.2)
