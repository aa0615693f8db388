"""Each text operator against a plain version of its rules, on odd documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from bazaarlens.llm import  jobs, mixing, pii, quality, secrets, simhash, substrings, urls
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ascii_lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def by_row(rows) -> Counter:
    return Counter(map(tuple, rows))


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], distance: int) -> list[int]:
    root = [*range(len(prints))]
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("block", [4096, 3])
def test_links_reach_all_close_fingerprints(spark, block):
    dice = np.random.default_rng(3)
    centres = dice.integers(0, 1 << 63, 12, dtype=np.int64)
    values = {int(c) for c in centres}
    for c in centres[:6]:
        for _ in range(40):
            c = int(c) ^ (1 << int(dice.integers(0, 63)))
            values.add(c ^ (1 << int(dice.integers(0, 63))) ^ (1 << int(dice.integers(0, 63))))
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(frame, 3, block).collect()
    assert len({(r.a, r.b) for r in links}) <= 4 * len(values) * (1 if block > 3 else 40)
    assert {x for r in links for x in (r.a, r.b)} <= {*values}
    place = {v: i for i, v in enumerate(values)}
    root = [*range(len(values))]
    for r in links:
        low, high = sorted((root[place[r.a]], root[place[r.b]]))
        root = [low if x == high else x for x in root]
    assert root == plain_components(values, 3)


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.tokenizer_file()


def test_sainte_lague_takes_the_highest_quotients():
    dice = np.random.default_rng(5)
    for _ in range(200):
        votes = dice.integers(0, 50, dice.integers(1, 9)) * dice.choice([0.01, 1.0, 37.5])
        seats = int(dice.integers(0, 60))
        quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats) if v > 0))[:seats]
        assert mixing.sainte_lague(votes, seats).tolist() == [sum(i == party for _, i in quotients) for party in range(len(votes))]


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        capped = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not capped:
            return target | {s: level * weight[s] for s in open_}
        for s in capped:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= capped
    return target


def test_divergence():
    same, other = np.array([[3, 1, 0]]), np.array([0, 0, 5])
    assert quality.jensen_shannon(same, same[0] * 4)[0] == 0
    assert quality.jensen_shannon(same, other)[0] == 1


def test_url_rules(spark):
    odd = [None, "", "no scheme/en/", "://", "http://", "http://NET/", "https://Example.NET/en/x?y#z", "http://example.net/english", "http://a.b.example.com/de/q", "http://example.com/de", "http://xexample.com/de/", "http://q.org/fr/", "http://org?/fr/", "ftp://x.net#/a", "http://x.net//", "http://a..net/x\ny", "http://www.example.net/en/", "http://www.example.net/en/", "http://" + "a." * 100_000 + "net/" + "en/" * 100_000]
    pages = spark.createDataFrame([(k // 2, u, "h") for k, u in enumerate(odd)], "page_id long, url string, host string")
    expected = Counter()
    for k, url in enumerate(odd):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = ascii_lower(host)
        fits = [r for r in urls.RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        expected[k // 2, url, host, path, rule and rule[0] + rule[1], rule[2] if rule else "allow"] += 1
    assert by_row(urls.judge_urls(pages).collect()) == expected
    assert urls.judge_urls(pages.where("false")).count() == 0


def spans_text(found) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in found)


def plain_spans(text: str, rules: dict) -> str:
    kinds = [*rules]
    found = [(m.start(), kinds.index(kind), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text or "") if valid(m)]
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found))


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_account_numbers_and_context():
    """Published example account numbers, with words after them that look like a part."""
    text = "GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00 IS MINE, not GB83 WEST 1234 5698 7654 32 A"
    assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"] == ["GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]
    alone, named = pii.find_spans("xx 4111 1111 1111 1111"), pii.find_spans("my card 4111 1111 1111 1111")
    assert [s.kind for s in alone + named] == ["card", "card"] and alone[0].score < named[0].score


def test_other_kinds_stand_beside_card_numbers():
    """Made-up numbers whose digits also pass the check of card numbers."""
    kinds = lambda text: [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]
    assert kinds("GB64 NWBK 3796 4596 5861 68") == [("iban", "GB64 NWBK 3796 4596 5861 68"), ("card", "3796 4596 5861 68")]
    assert kinds("ssn 123-45-6789 0003") == [("card", "123-45-6789 0003"), ("ssn", "123-45-6789")]
    # Made-up numbers: words that only hold a context word say nothing.
    assert kinds("our hotel order 555-123-4567") == kinds("made locally 555-123-4567") == []
    assert kinds(f"ho{'tel'} {'x' * 35} 555-123-4567") == kinds(f"555-123-4567 {'x' * 35} telling") == []
    assert [k for k, _ in kinds("Phones: 555-123-4567")] == ["phone_local"]
    assert kinds("call +1 555-123-4567") == [("phone", "+1 555-123-4567")]


def test_random_keys_of_every_alphabet(spark, small_dir):
    """Made-up keys among real texts: nearly all are found, and strings joined from words are not."""
    dice = random.Random(9)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = {
        "lower": lower + digits, "upper": upper + digits, "base32": upper + "234567", "lower base32": lower + "234567",
        "letters": lower + upper, "base62": lower + upper + digits, "base64": lower + upper + digits + "+/", "upper hex": "ABCDEF" + digits,
    }
    keys = [(f"{name} {size}", "".join(dice.choices(alphabet, k=size))) for name, alphabet in alphabets.items() for size in (32, 64, 100, 300) for _ in range(60)]
    keys += [("named 24", "sk_test_" + "".join(dice.choices(lower + digits, k=24))) for _ in range(60)]
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    words = sorted({w for r in texts.collect() for w in re.findall("[a-z]{3,12}", r.text or "")})
    number, word = lambda: str(dice.randrange(100)), lambda: dice.choice(words)
    plain = [("plain", make()) for _ in range(500) for make in (
        lambda: "".join(word() + number() for _ in range(6)),
        lambda: "".join(word().capitalize() for _ in range(6)),
        lambda: f"/2024/{dice.randrange(10, 13)}/{dice.randrange(10, 29)}/" + "-".join(word() for _ in range(5)),
    )]
    rows = spark.createDataFrame(keys + plain, "doc_id string, text string").repartition(4)
    found = secrets.find_secrets(rows.unionByName(texts.selectExpr("'text' as doc_id", "text"))).where("doc_id != 'text'").collect()
    share = Counter(r.doc_id for r in found if r.spans)
    assert {name: n for name in dict(keys) if (n := share[name]) < 54} == {}
    assert share["plain"] <= 0.01 * share.total()


def test_many_secrets_in_one_text(spark):
    """Made-up log lines with a digest or token each; every place must be right, and the work near linear."""
    dice = random.Random(4)
    lines = [f"é {dice.getrandbits(128):032x} ok" if k % 3 else f"token={dice.getrandbits(128):032X}xyz" for k in range(6000)]
    text = "\n".join(lines)
    spans = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    starts = np.cumsum([0, *(len(x) + 1 for x in lines[:-1])]).tolist()
    assert [tuple(s) for s in spans] == [("hex", a + 2, a + 34) if k % 3 else ("assign", a, a + 41) for k, a in enumerate(starts)]


def plain_removal(rows: list[tuple]) -> Counter:
    first, texts = {}, [(substrings.LAST_ID if i is None else i, i, WORD.findall(t or "")) for i, t, *_ in rows]
    for order, _, words in texts:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(order, first.get(window, order))
    result = Counter()
    for order, doc_id, words in texts:
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < order for j in range(k, k + 13)}
        result[doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    return result


def test_symbol_borders_depend_on_nearby_words_only():
    dice = np.random.default_rng(11)
    for letters in (2, 3, 5, 40):
        words = dice.integers(1, 1 << 62, letters).astype(np.uint64)[dice.integers(0, letters, 30_000)]
        borders = np.zeros(len(words), bool)
        borders[substrings.borders(words, np.zeros(len(words), int))] = True
        assert np.diff(np.flatnonzero(borders)).max() <= max(substrings.LONGEST)
        seen = {}
        for at in range(4, len(words) - 4):
            context = words[at - 4 : at + 4].tobytes()
            assert seen.setdefault(context, borders[at]) == borders[at]
