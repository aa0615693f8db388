"""What the text operators share: words, lineage cuts and batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import shared_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return: exactly what bytes.split() separates.
WORD = r"[^\x20\x09-\x0D]+"


# Text that a Python task splits into words at a time, in bytes.
PART_BYTES = 6 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def lower_words_of(text: str | None) -> list[bytes]:
    """The same with A-Z lower-cased and every other character as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """XXH64 of words, never 0; each word is hashed once while the table has room."""

    def __init__(self, seed: int = 0, room: int = 1_000_000) -> None:
        self.seed, self.room = seed, room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return value


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut anew so that rows with equal ``keys`` lie in one batch."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        ends = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if held and ends.all() and (held[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            held.append(batch)
            continue
        if held or not ends.all():
            yield pd.concat([*held, batch[~ends]], ignore_index=True)
        held = [batch[ends]]  # it may go on in the next batch
    if held:
        yield pd.concat(held, ignore_index=True)


def cut(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder and go on from that copy."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def map_batches(frame: DataFrame, per_batch: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Apply ``per_batch`` to slices of a few megabytes; it returns the columns of ``schema`` in order."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, PART_BYTES))
            for at in range(0, batch.num_rows, rows):
                columns = per_batch(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)

    return frame.mapInArrow(run, schema)


class CompactFilter:
    """A bitmap that tells tasks which rows a later join cannot need, so that they are not shuffled.

    Each key sets one of at most 2^``largest`` bits.  All keys pass, and of the
    others one in ``sparse`` at most; the join that follows decides.  With more keys than bits the
    filter lets most rows through, but never takes more room.
    """

    def __init__(self, keys: DataFrame, column: str, largest: int = 27, sparse: int = 16) -> None:
        self.bits = min(largest, max(6, (sparse * keys.count()).bit_length()))
        place = F.shiftrightunsigned(F.xxhash64(column), 64 - self.bits)
        one = F.lit(1).cast("long")
        words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", one, F.pmod(place, F.lit(64)).cast("int"))).alias("bits")).toPandas()
        bitmap = np.zeros(max(1, 1 << self.bits >> 6), np.int64)
        bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
        self.bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def passes(self, keys: list[bytes]) -> np.ndarray:
        """Which keys may be among those of the filter."""
        places = np.array([xxhash.xxh64_intdigest(k, 42) for k in keys], np.uint64) >> np.uint64(64 - self.bits)
        return (self.bitmap.value[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
