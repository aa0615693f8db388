"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets.

An Aho-Corasick automaton over the reversed vocabulary finds, for every position
of a piece, the longest token that starts there.  The encoder takes it, or the
next shorter token it begins with, if that may follow the previous token, and
steps back when none may.  Two tokens may stand side by side when byte-pair merging of their
joined bytes gives back exactly these two; the table of compatible pairs fills
as pairs are met.  A text position has one valid last token, so a dead position
stays dead and the work is linear in the text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.common import map_batches

# How byte-level vocabularies cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded pieces that a task remembers before it starts anew.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in vocabulary files: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encoder and decoder of one vocabulary; as a dict, it maps pieces to their packed ids."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a byte-level BPE tokenizer."""
        import ahocorasick

        super().__init__()
        spec, letters = json.loads(definition), _byte_letters()
        as_latin = lambda token: bytes(letters[c] for c in token).decode("latin-1")
        vocab = spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        names = {i: as_latin(t) for t, i in vocab.items() if t not in special}
        self.ids = {t: i for i, t in names.items()}
        self.merges, self.parts = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (self.ids[as_latin(t)] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            whole = self.ids[names[left] + names[right]]
            self.merges[left, right] = rank
            self.parts.setdefault(whole, (left, right, rank))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token[::-1], i)
        self.automaton.make_automaton()
        self.sizes = {i: len(t) for i, t in names.items()}
        # For each token the longest other token that it begins with.
        self.shorter = {i: next((self.ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.ids), None) for i, t in names.items()}
        texts = {i: t.encode("latin-1") for i, t in names.items()} | {i: t.encode() for t, i in special.items()}
        size = max(texts) + 1
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(texts.get(i, b"")) for i in range(size)])])

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank of the merge that ends it."""
        chain, until = [], NEVER
        while True:
            chain.append((token, until))
            if token not in self.parts:
                return chain[::-1]
            left, right, until = self.parts[token]
            token = right if side else left

    def may_follow(self, first: int, second: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two tokens again."""
        before, after = self._edge(first, 1), self._edge(second, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = before[i], after[j]
            rank = self.merges.get((x, y), NEVER)
            if rank < x_ends and rank <= y_ends and rank < NEVER:
                fits = False
                break
            if x_ends == y_ends == NEVER:
                fits = True
                break
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        self.compatible[first, second] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 letters for its bytes."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        n, sizes, shorter, compatible = len(piece), self.sizes, self.shorter, self.compatible
        # Of the matches at one place the longest comes first, so it is the last one written here.
        longest = dict([*self.automaton.iter(piece[::-1])][::-1])
        ids: list[int] = []
        at, dead, token = 0, bytearray(n + 1), longest.get(n - 1)
        while at < n:
            while token is not None:
                end = at + sizes[token]
                if not dead[end]:
                    if not ids:
                        break
                    fits = compatible.get((ids[-1], token))
                    if self.may_follow(ids[-1], token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is not None:
                ids.append(token)
                at = end
                token = longest.get(n - 1 - at)
            elif ids:
                dead[at] = 1
                at -= sizes[ids[-1]]
                token = shorter[ids.pop()]
            else:
                raise ValueError("the vocabulary lacks a byte of this text")
        return ids

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.encode_piece(piece.encode("utf-8", "surrogatepass").decode("latin-1"))).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers; special tokens in it count as such."""
        if self.special_pattern and any(s in text for s in self.special):
            parts = self.special_pattern.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of tokens, gathered from the offset table."""
        begins, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.bytes[np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)].tobytes()


_codecs: dict[str, BytePairCodec] = {}


def _codec(name: str) -> BytePairCodec:
    """The codec of a distributed tokenizer file; built once in each Python worker."""
    if name not in _codecs:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _codecs[name] = BytePairCodec(file.read())
    return _codecs[name]


def _distribute(spark: SparkSession, tokenizer: str) -> str:
    """Send the tokenizer file to every executor, so that only the driver needs its path."""
    spark.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, token_ids.  Null and empty texts give an empty array."""
    name = _distribute(docs.sparkSession, tokenizer)

    def encode(batch) -> list:
        codec = _codec(name)
        packed = [codec.encode(x or "") for x in batch.column("text").to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int32)
        return [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn rows of (doc_id, token_ids) into (doc_id, token_ids, text); broken UTF-8 is replaced."""
    name = _distribute(encoded.sparkSession, tokenizer)

    def decode(batch) -> list:
        codec, column = _codec(name), batch.column("token_ids")
        ids, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()  # of the slice, into all values
        return [batch.column("doc_id"), column, [_text(codec, ids[a:b]) for a, b in zip(offsets, offsets[1:])]]

    return map_batches(encoded.select("doc_id", "token_ids"), decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, text string")


def _text(codec: BytePairCodec, ids: Iterable[int]) -> str:
    return codec.decode(ids).decode("utf-8", "replace")
