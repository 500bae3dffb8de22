"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

A passage is a string of ``length`` bytes. Sorting every suffix of a corpus takes many times its size on disk,
so only a sample of places is compared across documents, and what lies between is induced from them. The sample is
drawn by content: each window of ``length`` bytes belongs to the smallest hash of the shorter strings
inside it, so equal windows belong to equal hashes wherever they stand. Neighbouring windows with the same hash form a block.
First blocks are compared as wholes; only where blocks of one hash differ are their single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage

#: Windows of a long text that are hashed at a time.
PIECE = 1 << 20
#: The sampled strings have this share of a passage's length.
SAMPLED = 0.5
_BASE = 0x9E3779B97F4A7C15


def _chain(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair of first and size, one after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PassageHasher:
    """Rolling hashes of one text's windows."""

    def __init__(self, length: int) -> None:
        self.length, self.short = length, max(1, int(length * SAMPLED))
        self.letters = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = _chain(_BASE, PIECE + length)
        self.down = _chain(pow(_BASE, -1, 1 << 64), PIECE + length)

    def _sums(self, text: bytes) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.letters[np.frombuffer(text, np.uint8)] * self.up[:len(text)], out=out[1:])
        return out

    def _between(self, sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _mix((sums[b] - sums[a]) * self.down[a])

    def pieces(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        for at in range(0, len(text) - self.length + 1, PIECE):
            yield at, text[at:at + PIECE + self.length - 1]

    def blocks(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """(first window, last window, smallest hash, hash of all the text they cover, whether the smallest hash comes twice or more).

        Only in the last case can windows of one block equal each other.
        """
        for at, part in self.pieces(text):
            sums, span = self._sums(part), self.length - self.short + 1
            hashes = _mix((sums[self.short:] - sums[:-self.short]) * self.down[:len(part) - self.short + 1])
            n = len(hashes) - span + 1
            # smallest of each ``span`` in a row: from the end of one stretch and the start of the next
            padded = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max, np.uint64)
            padded[:len(hashes)] = hashes
            rows = padded.reshape(-1, span)
            ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
            low = np.minimum(ahead, np.minimum.accumulate(rows, axis=1).ravel()[span - 1:span - 1 + n])
            first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
            last = np.append(first[1:], n) - 1
            whole = _mix(self._between(sums, first, last + self.length) + (last - first).astype(np.uint64))
            reach = last - first + span
            times = np.add.reduceat(hashes[_ranges(first, reach)] == np.repeat(low[first], reach), np.cumsum(reach) - reach, dtype=np.int64)
            yield first + at, last + at, low[first], whole, times > 1

    def windows(self, text: bytes, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place, hash) of the windows in the given blocks."""
        for at, part in self.pieces(text):
            mine = (first >= at) & (first < at + PIECE)
            if mine.any():
                size = last[mine] - first[mine] + 1
                place = _ranges(first[mine] - at, size)
                yield place + at, self._between(self._sums(part), place, place + self.length)


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, n = PassageHasher(length), [], 0
        names = ["doc", "first", "last", "low", "whole", "inner"]

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([_long(np.concatenate(c)) for c in zip(*held)], names=names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                for found_ in hasher.blocks(text.as_py()):
                    held.append((np.full(len(found_[0]), doc), *found_))
                    n += len(found_[0])
                if n > 100_000:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(found, "doc long, first long, last long, low long, whole long, inner long")


def _marks(blocks: DataFrame) -> DataFrame:
    """Blocks that may hold repeats: ``(doc, first, last, repeated)``; those not known as ``repeated`` need a look at single windows.

    Equal blocks repeat as wholes. Where one hash has different blocks, or comes twice in a block, one block of each kind is looked at.
    """
    # most hashes come once: they go by a count of the hashes alone, before anything wider is shuffled
    lows = blocks.groupBy("low").agg(F.count("*").alias("total"), F.max("inner").alias("any_inner")).where("total > 1 OR any_inner = 1")
    open_ = cut_lineage(blocks.drop("inner").join(lows.drop("total"), "low"))
    kinds = open_.groupBy("low", "whole").agg(F.count("*").alias("n"), F.max("any_inner").alias("any_inner"), F.min(F.struct("doc", "first")).alias("one"))
    several = kinds.groupBy("low").agg(F.count("*").alias("kinds"))
    marked = open_.drop("any_inner").join(kinds.join(several, "low"), ["low", "whole"]).withColumn(
        "look", ((F.col("kinds") > 1) | (F.col("any_inner") == 1)) & ((F.col("n") == 1) | (F.struct("doc", "first") == F.col("one"))))
    return marked.where("n > 1 OR look").select("doc", "first", "last", (F.col("n") > 1).alias("repeated"), "look")


def _single_windows(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    looked = marks.where("look").groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("blocks"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PassageHasher(length)
        for batch in batches:
            for doc, text, blocks in zip(batch.column(0).to_numpy(), batch.column(2), batch.column(3)):
                first, last = (blocks.values.field(i).to_numpy() for i in (0, 1))
                for place, value in hasher.windows(text.as_py(), first, last):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), doc)), _long(place), _long(value)], names=["doc", "place", "value"])

    # doc_id comes along so that this join and the last one read one shuffle of the texts
    return docs.join(looked, "doc").select("doc", "doc_id", "text", "blocks").mapInArrow(hashed, "doc long, place long, value long")


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``.

    Each byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in the same text or another;
    overlapping occurrences count, and all are judged on the input. ``removed`` lists (from, to) runs of bytes,
    ``kept`` is what remains, as bytes, since a run may end inside a character. A null text is empty. Equal rows repeat each other.
    An empty table gives an empty result. Strings are compared by 64-bit hashes.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    marks = cut_lineage(_marks(_blocks(texts.select("doc", "text"), length)))
    windows = _single_windows(texts, marks, length)
    # rows of three numbers; a window of many documents streams through its task
    again = windows.withColumn("n", F.count("*").over(Window.partitionBy("value"))).where("n > 1")
    runs = marks.where("repeated").select("doc", "first", "last").unionAll(
        again.select("doc", F.col("place").alias("first"), F.col("place").alias("last")))
    runs = runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, runs_ in zip(batch.column(1), batch.column(2)):
                text, spans, rest = text.as_py(), [], []
                if runs_.is_valid:
                    first, last = (runs_.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate(last[order] + length)
                    new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
                    spans = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
                at = 0
                for a, b in spans:
                    rest.append(text[at:a])
                    at = b
                removed.append([{"from": a, "to": b} for a, b in spans])
                kept.append(b"".join([*rest, text[at:]]))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(
                removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "doc", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<from: long, to: long>>, kept binary")
