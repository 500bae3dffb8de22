"""SimHash near-duplicates by a generalised pigeonhole search.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in at most ``distance`` bits. The search cuts the bits into
four partitions, puts correlated bits together, and lets every fingerprint
choose its own threshold per partition: if the thresholds, each plus one, add up
to ``distance + 1``, any linked fingerprint agrees with it within the threshold in one
partition at least. A small dynamic program picks the thresholds with the fewest
expected candidates, so a value that many fingerprints share is not probed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage
from loanlens.llm.components import connected_components

PARTS = 4
WIDTH = 64 // PARTS
#: Rows of one bucket that one task compares with each other.
TILE = 4096
#: Buckets up to this size are compared by shifting the sorted rows against themselves.
SMALL = 24
_LANES = np.uint64(0x0101010101010101)
_SHINGLES_AT_ONCE = 400_000


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array of hashes: the bits set in over half of them."""
    sizes = np.array([len(h) for h in hashes])
    flat = np.concatenate(hashes)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # byte lanes hold counts up to 255, so sums run over chunks of that length at most
    chunks = [np.arange(a, a + n, 255) for a, n in zip(first, sizes)]
    starts = np.concatenate(chunks)
    owner = np.concatenate([[0], np.cumsum([len(c) for c in chunks])[:-1]])
    out = np.zeros(len(hashes), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(bit)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), owner, axis=0)
        for byte in range(8):
            out |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def _hashes(text: bytes | None, words: int) -> np.ndarray:
    found = (text or b"").lower().split()  # lower() and split() of bytes know ASCII only
    if not found:
        return np.zeros(1, np.uint64)
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, 42) for s in shingles), np.uint64)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``: SimHash of each text as a 64-bit integer.

    ASCII capitals are lowered; a shingle is ``words`` words joined by spaces,
    repeats included; a shorter text is one shingle. A text without words, or a
    null one, has fingerprint zero. Other columns are ignored.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            done, held, n = [], [], 0
            for i in range(len(texts)):
                held.append(_hashes(texts[i].as_py(), words))
                n += len(held[-1])
                if n > _SHINGLES_AT_ONCE or i == len(texts) - 1:
                    done.append(_majority_bits(held))
                    held, n = [], 0
            if done:
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(done).view(np.int64))],
                                                 names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _correlated_partitions(prints: DataFrame) -> list[list[int]]:
    """The 64 bits in four groups; bits that go together share a group.

    The counts behind it cover all fingerprints and come to 64 x 64 numbers.
    """
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    matrix = np.zeros(4096)
    for cell, n in cells:
        matrix[cell] = abs(n)
    matrix = matrix.reshape(64, 64)
    np.fill_diagonal(matrix, 0)
    free, groups = set(range(64)), []
    for _ in range(PARTS):
        left = sorted(free)
        group = [left[int(np.argmax(matrix[np.ix_(left, left)].sum(axis=1)))]]
        free.discard(group[0])
        while len(group) < WIDTH:
            left = sorted(free)
            group.append(left[int(np.argmax(matrix[np.ix_(left, group)].sum(axis=1)))])
            free.discard(group[-1])
        groups.append(group)
    return groups


def _gather(values: np.ndarray, bits: list[int]) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for place, bit in enumerate(bits):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return out


def _value_counts(prints: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """How many fingerprints hold each value of each partition; 4 x 65,536 numbers for any input."""
    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, 1 << WIDTH), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, bits in enumerate(groups):
                total[part] += np.bincount(_gather(values, bits), minlength=1 << WIDTH)
        found = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total.ravel()[found])], names=["cell", "n"])

    cells = (prints.select("fingerprint").mapInArrow(valued, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(PARTS << WIDTH, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(PARTS, -1)


def _within(counts: np.ndarray, distance: int) -> np.ndarray:
    """[part, t, value]: fingerprints whose value differs in t bits or fewer."""
    flip = np.arange(1 << WIDTH)
    around = lambda x: sum(x[:, flip ^ (1 << bit)] for bit in range(WIDTH))
    exact = [counts.astype(np.float64)]
    for t in range(1, distance + 1):
        # a value at t bits is reached t times from those at t - 1, besides steps back from t - 2
        back = (WIDTH - t + 2) * exact[t - 2] if t > 1 else 0
        exact.append((around(exact[t - 1]) - back) / t)
    return np.cumsum(np.stack(exact, axis=1), axis=1)


def _thresholds(values: np.ndarray, within: np.ndarray, distance: int) -> np.ndarray:
    """Thresholds by dynamic programming, [part, row]; -1 leaves a partition out."""
    n, budget = values.shape[1], distance + 1
    probes = np.cumsum([1.0] + [_choose(WIDTH, t) for t in range(1, distance + 1)])
    best = np.full((budget + 1, n), np.inf)
    best[0] = 0
    picks = np.zeros((PARTS, budget + 1, n), np.int8)
    for part in range(PARTS):
        new = np.full_like(best, np.inf)
        for spent in range(budget + 1):
            for take in range(spent + 1):
                cost = best[spent - take] + (within[part, take - 1, values[part]] + probes[take - 1] if take else 0)
                better = cost < new[spent]
                new[spent][better] = cost[better]
                picks[part, spent][better] = take
        best = new
    spent, out, row = np.full(n, budget), np.zeros((PARTS, n), np.int64), np.arange(n)
    for part in reversed(range(PARTS)):
        take = picks[part, spent, row].astype(np.int64)
        out[part] = take - 1
        spent = spent - take
    return out


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _flips(distance: int) -> list[np.ndarray]:
    """Masks of exactly t bits within a partition, for each t."""
    masks = [np.zeros(1, np.int64)]
    for _ in range(distance):
        longer = (masks[-1][:, None] | (1 << np.arange(WIDTH))[None, :])[(masks[-1][:, None] & (1 << np.arange(WIDTH))[None, :]) == 0]
        masks.append(np.unique(longer))
    return masks


def _bucket_rows(values: np.ndarray, groups: list[list[int]], counts: np.ndarray, within: np.ndarray,
                 flips: list[np.ndarray], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bucket, fingerprint, role) rows; role 1: may be found, 2: searches, 3: both.

    A bucket with more than TILE rows is laid out as tiles: a row to be found
    goes to every column of its line of tiles, a searching row to every line of its column.
    """
    own = np.stack([_gather(values, bits) for bits in groups])
    limits = _thresholds(own, within, distance)
    spread = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    for part in range(PARTS):
        for t in range(distance + 1):
            rows = np.arange(len(values)) if t == 0 else np.flatnonzero(limits[part] >= t)
            if not len(rows):
                continue
            at = (own[part][rows][:, None] ^ flips[t][None, :]).ravel()
            rows = np.repeat(rows, len(flips[t]))
            held = counts[part][at] > 0
            at, rows = at[held], rows[held]
            tiles = (counts[part][at] + TILE - 1) // TILE
            line = (spread[rows] % tiles.astype(np.uint64)).astype(np.int64)
            again = np.repeat(np.arange(len(rows)), tiles)
            other = np.arange(len(again)) - np.repeat(np.cumsum(tiles) - tiles, tiles)
            key = lambda a, b: ((part << WIDTH | at[again]) << 40) | (a << 20) | b
            searches = limits[part][rows[again]] >= t
            if t == 0:
                same = other == line[again]
                yield key(line[again], other), values[rows[again]], np.where(same & searches, 3, 1).astype(np.int8)
                searches &= ~same
            yield key(other, line[again])[searches], values[rows[again]][searches], np.full(int(searches.sum()), 2, np.int8)


def _tree_links(values: np.ndarray, roles: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all linked rows of one bucket, at most one per row.

    A breadth-first walk compares each row once with those not reached yet.
    """
    left, found = np.arange(len(values)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= distance
            near &= ((roles[left] | roles[at]) & 2 > 0) & ((roles[left] & 1 > 0) | (roles[at] & 1 > 0))
            hit = left[near]
            if len(hit):
                found.append((np.full(len(hit), values[at]), values[hit]))
                queue.extend(hit)
                left = left[~near]
    return found


def _bucket_links(keys: np.ndarray, values: np.ndarray, roles: np.ndarray,
                  distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each bucket of rows sorted by bucket."""
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edge)
    small = np.repeat(sizes <= SMALL, sizes)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for shift in range(1, min(SMALL, int(sizes.max(initial=1)))):
        a, b = slice(None, -shift), slice(shift, None)
        hit = small[a] & (keys[a] == keys[b]) & (np.bitwise_count(values[a] ^ values[b]) <= distance) & (values[a] != values[b])
        found.append((values[a][hit], values[b][hit]))
    for k in np.flatnonzero(sizes > SMALL):
        rows = slice(edge[k], edge[k + 1])
        found += _tree_links(values[rows], roles[rows], distance)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints at ``distance`` bits or fewer.

    ``prints`` holds distinct values of ``fingerprint``. The links span the
    same components as all linked pairs do, without listing each pair of a dense group.
    """
    groups = _correlated_partitions(prints)
    counts = _value_counts(prints, groups)
    spark = prints.sparkSession
    shared = spark.sparkContext.broadcast((counts, _within(counts, distance), _flips(distance)))

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for keys, prints_, roles in _bucket_rows(values, groups, *shared.value, distance):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints_.view(np.int64)), pa.array(roles)],
                                                 names=["bucket", "fingerprint", "role"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _bucket_links(rows[0], rows[1].view(np.uint64), rows[2], distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int8)]
        for batch in batches:
            held = [np.concatenate([x, batch.column(i).to_numpy(zero_copy_only=False)]) for i, x in enumerate(held)]
            last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0  # the last bucket may go on
            if last:
                yield result([x[:last] for x in held])
                held = [x[last:] for x in held]
        if len(held[0]):
            yield result(held)

    buckets = prints.select("fingerprint").mapInArrow(bucketed, "bucket long, fingerprint long, role byte")
    return (buckets.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "bucket")
            .sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest doc_id that links of ``distance`` bits or
    fewer reach, the document's own included. Documents without words share
    fingerprint zero and link like any others. Repeated rows give repeated
    rows; a null doc_id keeps its row and takes the smallest id of its group,
    or null where there is none. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, words))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes, distance))
    labelled = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
