"""Find personal data: patterns propose spans, validators confirm, context scores.

E-mail addresses, IP addresses, payment cards and phone numbers are always
reported when they pass their checks, whatever their score.  Further kinds are reported when their
score, raised by telling words nearby, reaches the threshold.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import map_batches


class Span(NamedTuple):
    kind: str
    start: int  # in characters
    end: int  # exclusive
    score: float


def luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers, written without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_in(run: str) -> str:
    """The longest beginning of a run of capitals and digits that is an account number, up to a space or the end."""
    while len(run.replace(" ", "")) >= 15:
        if mod97(run.replace(" ", "")):
            return run
        run = run.rpartition(" ")[0]
    return ""


_digits = re.compile(r"[0-9]").findall
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
BASE = {
    "ip": (re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ".", lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), "", lambda m: 12 <= len(d := "".join(_digits(m[0]))) <= 19 and luhn(d)),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), "+", lambda m: 9 <= len(_digits(m[0])) <= 15),
}
# Score of a checked base span by itself, and words nearby that raise it.
BASE_SCORE = 0.8
BASE_CONTEXT = {
    "email": ("mail", "e-mail", "email", "contact", "correo", "kontakt"),
    "ip": ("ip", "server", "address", "host"),
    "card": ("card", "visa", "credit", "karte", "kreditkarte", "tarjeta", "carte"),
    "phone": ("phone", "telephone", "tel", "call", "mobile", "fax"),
}
# Kinds beyond the base: pattern, what part of a match passes the check, own score, and words nearby that raise it.
# Account numbers are looked up from each word, as the words after one may look like a part of it.
MORE = {
    "iban": (re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b))"), account_in, 0.9, ("iban", "account", "konto", "cuenta", "compte")),
    "ssn": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), lambda t: t if t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000" else "", 0.4, ("ssn", "social security", "tax id")),
    "phone_local": (re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"), lambda t: t, 0.4, ("phone", "telephone", "tel", "call", "mobile", "telefon", "teléfono", "fax")),
}
CONTEXT_BONUS = 0.4
# Context words stand by themselves, but for a plural s: "tel" is not in "hotel".
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})s?\b", re.IGNORECASE) for kind, words in (BASE_CONTEXT | {k: m[3] for k, m in MORE.items()}).items()}
LONGEST_CONTEXT = 20
KINDS = ("email", *BASE, *MORE)
HAS_DIGIT = re.compile(r"[0-9]")


def find_emails(text: str) -> list[Span]:
    """Addresses, looked up from each @ so that long runs of letters cost no extra steps."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(Span("email", start, done := domain.end(), 1.0))
        at = text.find("@", max(at + 1, done))
    return found


def find_spans(text: str | None, threshold: float = 0.6, window: int = 40) -> list[Span]:
    """All spans of a text by start, then by the order of kinds above."""
    text = text or ""

    def score(own: float, start: int, end: int, kind: str) -> float:
        # Words are seen whole, also at the edges of the window.
        found = _CONTEXT[kind].finditer(text, max(0, start - window), end + window + LONGEST_CONTEXT)
        return min(own + CONTEXT_BONUS * any(w.end() <= end + window for w in found), 1.0)

    found = find_emails(text)
    if HAS_DIGIT.search(text):
        for kind, (pattern, needs, valid) in BASE.items():
            if needs in text:
                found += [Span(kind, m.start(), m.end(), 1.0) for m in pattern.finditer(text) if valid(m)]
    found = [s._replace(score=score(BASE_SCORE, s.start, s.end, s.kind)) for s in found]
    if HAS_DIGIT.search(text):
        # Digits of other kinds pass for a card number by chance, so base spans hide none of them.
        # A local phone number inside an international one is the same number.
        international = {i for s in found if s.kind == "phone" for i in range(s.start, s.end)}
        covered = set()
        for kind, (pattern, accepted, own, _) in MORE.items():
            if kind == "phone_local":
                covered |= international
            for m in pattern.finditer(text):
                place = range(m.start(), m.start() + len(accepted(m[m.re.groups])))
                rated = score(own, place.start, place.stop, kind)
                if place and rated >= threshold and covered.isdisjoint(place):
                    found.append(Span(kind, place.start, place.stop, rated))
                    covered.update(place)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame, threshold: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end, score).

    Whole texts are searched; null and empty texts have no spans.  Each row is
    searched by itself, also when rows repeat; an empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def search(batch) -> list:
        import pyarrow as pa

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [batch.column("doc_id"), pa.array([[s._asdict() for s in find_spans(x, threshold)] for x in batch.column("text").to_pylist()], kind)]

    return map_batches(texts, search, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int,score:double>>")
