"""Per-text counts that the quality rules and the quality classifier share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_marks", "n_digits", "n_distinct_words", "n_stutters", "n_lines")
WINDOW = 8
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(WINDOW)], np.uint64)


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that occur twice or more.

    ``ids`` numbers the words of one text. Windows are named exactly by joining the
    names of their halves.
    """
    if len(ids) <= window:
        return 0
    names, half = ids, 1
    while half < window:
        pairs = names[:-half] * (int(names.max()) + 1) + names[half:]
        names, half = np.unique(pairs, return_inverse=True)[1], 2 * half
    again = np.bincount(names)[names] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    covered[:-window][again] += 1
    covered[window:][again] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; all zero for a null or empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    solid = raw.translate(None, _SPACE)
    without = lambda chars: len(solid) - len(solid.translate(None, chars))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    repeated = 0
    if len(words) > WINDOW:
        n = len(words) - WINDOW + 1
        rolled = sum(hashes[i:i + n] * _POWERS[i] for i in range(WINDOW))
        rolled.sort()
        if (rolled[1:] == rolled[:-1]).any():  # only then can a window repeat; names decide it exactly
            numbers: dict[bytes, int] = {}
            repeated = repeated_words(np.array([numbers.setdefault(w, len(numbers)) for w in words]))
    return (len(words), len(text) - len(raw) + len(solid), without(_SYMBOLS), len(lines) - len(set(lines)), repeated,
            without(_CAPITALS), without(b"!?"), without(b"0123456789"), len(set(words)),
            int((hashes[1:] == hashes[:-1]).sum()), len(lines))


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with COUNTS over its whole ``text``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count_text(x.as_py()) for x in batch.column(len(keep))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *(pa.array(c) for c in rows.T)],
                                             names=[*keep, *COUNTS])

    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]] + [f"{c} long" for c in COUNTS])
    return rows.mapInArrow(counted, schema)
