"""Sampled subword segmentations without repeats, and their decoding.

A SentencePiece vocabulary allows many segmentations of a text. Giving each one's
log probability independent Gumbel noise and taking the k largest draws k distinct ones in
proportion to probability. The largest are found without listing segmentations, by an
A-star search over the lattice: a set of segmentations with a common
beginning has noise of its own, drawn from their joint probability and below that of the set it was
split from. The best set is opened along one path at a time; what the path leaves out goes back to the queue.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No piece crosses from one match to the next: a line break, or a word with the spaces before it.
CHUNK = re.compile(r"\n| *[^ \n]+| +")
_CHARS_AT_ONCE = 1_000_000


class PieceLattice:
    """The pieces of a model with their log probabilities, spaces written as spaces.

    A BPE model scores pieces by rank; rank r then stands for a probability in proportion to 1 / (r + 1).
    A character without a piece is spelt in byte pieces; where that takes several, its code point plus ``unknown``
    stands for them in a lattice.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.unknown = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(self.unknown)])
        if (scores == np.round(scores)).all():
            ranks = np.where(scores < 0, -scores, 0) + 1
            scores = -np.log(ranks) - np.log((1 / ranks).sum())
        self.scores, self.text, self.bytes = scores, [b""] * self.unknown, np.full(256, -1, np.int32)
        pieces: dict[str, int] = {}
        for i in range(self.unknown):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ")
                if not CHUNK.fullmatch(piece):
                    raise ValueError(f"piece {i} crosses a word border")
                pieces[piece], self.text[i] = i, piece.encode()
        if self.bytes.min() < 0:
            raise ValueError("the model has no piece for every byte")
        scores[self.bytes] = self.byte_score = scores.min()
        self._grow(pieces)

    def _grow(self, pieces: dict[str, int]) -> None:
        """A tree of the pieces as a table: ``step[node, letter]`` is the next node, 0 for none; node 1 is the root.

        Letters number the characters of longer pieces; all others can only be pieces of their own.
        """
        letters = sorted({c for p in pieces if len(p) > 1 for c in p})
        self.letter = np.zeros(0x110000, np.int16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(0x110000, -1, np.int32)
        number, nodes, ends = {c: i + 1 for i, c in enumerate(letters)}, {"": 1}, [-1, -1]
        rows: list[tuple[int, int, int]] = []
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
            if any(c not in number for c in piece):
                continue
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(ends)
                    rows.append((nodes[piece[:n - 1]], number[piece[n - 1]], len(ends)))
                    ends.append(-1)
            ends[nodes[piece]] = i
        bare = np.flatnonzero(self.single[:128] < 0)  # one byte each
        self.single[bare] = self.bytes[bare]
        self.step = np.zeros((len(ends), len(letters) + 1), np.int32)
        at = np.array(rows).T
        self.step[at[0], at[1]] = at[2]
        self.ends = np.array(ends, np.int32)

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of all pieces in a row of code points, by start, longest first; chunks end in -1."""
        starts = np.flatnonzero(codes >= 0).astype(np.int32)
        letters = np.where(codes >= 0, self.letter[codes], 0)
        own = self.single[codes[starts]]
        found = [(starts, starts + 1, np.where(own >= 0, own, self.unknown + codes[starts]))]
        node, at, n = self.step[1, letters[starts]], starts, 1
        while True:
            live = node > 0
            node, at = node[live], at[live]
            if not len(at):
                break
            node = self.step[node, letters[at + n]]
            n += 1
            piece = self.ends[node]
            whole = (piece >= 0) & (node > 0)
            found.append((at[whole], at[whole] + n, piece[whole]))
        start, end, piece = (np.concatenate(x) for x in zip(*found[::-1]))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], piece[order]

    def spelt(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with the byte pieces of characters that have no piece."""
        if not len(ids) or ids.max() < self.unknown:
            return ids
        out = [self.bytes[list(chr(i - self.unknown).encode())] if i >= self.unknown else [i] for i in ids.tolist()]
        return np.concatenate(out).astype(np.int32)


class _Batch:
    """Lattices of the distinct chunks of some texts, ready to draw paths from all at once."""

    def __init__(self, lattice: PieceLattice, texts: list[str]) -> None:
        numbers: dict[str, int] = defaultdict(count().__next__)
        chunks = [CHUNK.findall(" " + t) if t else [] for t in texts]  # models put a space before the first word
        self.words = [np.fromiter(map(numbers.__getitem__, x), np.int32, len(x)) for x in chunks]
        sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
        self.end = np.cumsum(sizes + 1) - 1  # each chunk's end has a node of its own
        self.first = self.end - sizes
        codes = np.frombuffer("\0".join(numbers).encode("utf-32-le") + b"\0\0\0\0", np.int32).copy()
        codes[self.end] = -1
        self.start, self.next, self.piece = lattice.edges(codes)
        self.offset = np.searchsorted(self.start, np.arange(len(codes) + 1))
        scores = np.append(lattice.scores, 0)[np.minimum(self.piece, lattice.unknown)]
        for e in np.flatnonzero(self.piece >= lattice.unknown):
            scores[e] = lattice.byte_score * len(chr(self.piece[e] - lattice.unknown).encode())
        self._weigh(scores, np.repeat(self.end, sizes + 1) - np.arange(len(codes)))

    def _weigh(self, scores: np.ndarray, depth: np.ndarray) -> None:
        """Odds of each edge among those that leave its node, over all ways to the end, which is ``depth`` characters off."""
        total, self.log_odds = np.zeros(len(depth)), np.empty(len(scores))
        order = np.argsort(depth.astype(np.int32), kind="stable")
        bounds = np.flatnonzero(np.concatenate([[True], np.diff(depth[order]) > 0, [True]]))
        for a, b in zip(bounds[1:], bounds[2:]):
            at = order[a:b]
            sizes = self.offset[at + 1] - self.offset[at]
            offset = np.cumsum(sizes) - sizes
            edges = np.repeat(self.offset[at] - offset, sizes) + np.arange(sizes.sum())
            value = scores[edges] + total[self.next[edges]]
            top = np.maximum.reduceat(value, offset)
            total[at] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes)), offset))
            self.log_odds[edges] = value - np.repeat(total[at], sizes)
        self.odds = np.exp(self.log_odds)

    def leaving(self, node: int) -> slice:
        return slice(int(self.offset[node]), int(self.offset[node + 1]))

    def _choose(self, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge on which each draw from [0, 1) falls."""
        edge = self.offset[node]
        last, out, open_ = self.offset[node + 1] - 1, edge.copy(), np.arange(len(node))
        while len(open_):
            draw = draw - self.odds[edge]
            more = (draw >= 0) & (edge < last)
            open_, draw, edge, last = open_[more], draw[more], edge[more] + 1, last[more]
            out[open_] = edge
        return out

    def draw(self, words: np.ndarray, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path to the end for each entry: (entry, edge) in order of entry and step."""
        entry, edge, at, node, step = [], [], np.arange(len(words)), nodes.copy(), 0
        ends = self.end[words]
        while True:
            open_ = node != ends[at]
            at, node = at[open_], node[open_]
            if not len(at):
                break
            chosen = self._choose(node, _uniform(seeds[at], step))
            entry.append(at)
            edge.append(chosen)
            node, step = self.next[chosen], step + 1
        if not entry:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        entry, edge = np.concatenate(entry), np.concatenate(edge)
        order = np.argsort(entry, kind="stable")
        return entry[order], edge[order]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on seed and step only."""
    return (_mix(seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(24)) / 2.0 ** 40


def _below(location: np.ndarray, bound: float, noise: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``location`` given that it lies below ``bound``."""
    return -np.logaddexp(-bound, -(location + noise))


def _gumbel(seeds: np.ndarray, step: int) -> np.ndarray:
    return -np.log(-np.log(_uniform(seeds, step) * (1 - 2e-12) + 1e-12))


def sample_batch(lattice: PieceLattice, texts: list[str], seeds: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations, likeliest draw first: (piece ids, log probability, log inclusion score)."""
    if not any(texts):
        return [[(np.zeros(0, np.int32), 0.0, 0.0)] for _ in texts]
    batch = _Batch(lattice, texts)
    seeds = _mix(seeds.astype(np.uint64))
    # a queue entry: minus its noisy value, path and step it leaves, edges left out there; the root holds everything
    queues = [[(-float(g), -1, 0, ())] if len(w) else [] for g, w in zip(_gumbel(seeds, 0), batch.words)]
    paths: list[list[tuple[np.ndarray, np.ndarray, float]]] = [[] for _ in texts]
    for turn in range(samples):
        begun, words, nodes, draws, sizes = [], [], [], [], []
        for d, queue in enumerate(queues):
            if not queue:
                continue
            value, path, step, banned = heapq.heappop(queue)
            word, node, head, head_word = 0, batch.first[batch.words[d][0]], np.zeros(0, np.int64), np.zeros(0, np.int64)
            key = _mix(seeds[d:d + 1] + np.uint64(turn + 1))
            if path >= 0:
                edges, of_word, _ = paths[d][path]
                out = batch.leaving(batch.start[edges[step]])
                odds = np.exp(batch.log_odds[out])
                odds[[e - out.start for e in banned]] = 0
                pick = out.start + int(np.searchsorted(np.cumsum(odds), _uniform(key, 1)[0] * odds.sum(), side="right"))
                pick = min(pick, out.start + int(np.flatnonzero(odds)[-1]))
                head, head_word = np.append(edges[:step], pick), of_word[:step + 1]
                word, node = int(of_word[step]), batch.next[pick]
            rest = batch.words[d][word:]
            at = batch.first[rest]
            at[0] = node
            begun.append((d, -value, step, banned, head, head_word, word))
            words.append(rest), nodes.append(at), sizes.append(len(rest))
            draws.append(key + np.arange(len(rest), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        if not begun:
            break
        entry, edge = batch.draw(np.concatenate(words), np.concatenate(nodes), _mix(np.concatenate(draws)))
        bounds = np.searchsorted(entry, np.concatenate([[0], np.cumsum(sizes)]))
        offset = 0
        for (d, value, step, banned, head, head_word, word), a, b, n in zip(begun, bounds, bounds[1:], sizes):
            edges = np.concatenate([head, edge[a:b]])
            of_word = np.concatenate([head_word, entry[a:b] - offset + word])
            offset += n
            logs = batch.log_odds[edges]
            before = np.cumsum(logs) - logs
            paths[d].append((edges, of_word, value))
            # what this path leaves out at each step from here on
            left = -np.expm1(np.minimum(logs[step:], 0))
            if banned:
                left[0] -= np.exp(batch.log_odds[list(banned)]).sum()
            with np.errstate(divide="ignore"):
                mass = np.where(left > 1e-12, np.log(np.maximum(left, 1e-300)), -np.inf) + before[step:]
            noisy = _below(mass, value, _gumbel(_mix(seeds[d] + np.arange(len(mass), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)), turn + 7))
            # only as many of them as are still to be drawn can come up, and one more for the threshold
            most = samples - turn
            best = np.argpartition(-noisy, most)[:most] if len(noisy) > most else np.arange(len(noisy))
            for k in best:
                if mass[k] > -np.inf:
                    heapq.heappush(queues[d], (-float(noisy[k]), len(paths[d]) - 1, int(k) + step, (*(banned if k == 0 else ()), int(edges[k + step]))))
    out = []
    for found, queue in zip(paths, queues):
        rows = []
        for edges, _, _ in found:
            log_p = float(batch.log_odds[edges].sum())
            x = log_p + queue[0][0] if queue else np.inf  # against the best value that was not drawn
            inclusion = x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 30)))))
            rows.append((lattice.spelt(batch.piece[edges].astype(np.int32)), log_p, inclusion))
        out.append(rows or [(np.zeros(0, np.int32), 0.0, 0.0)])
    return out


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Send the model file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2) -> DataFrame:
    """All columns of ``docs`` with ``sample``, ``piece_ids``, ``log_prob`` and ``log_inclusion``.

    Each row comes back once per sample, numbered from 1 in the order drawn; samples of a row never repeat, so a text with fewer
    segmentations gives fewer rows. ``log_inclusion`` is the logarithm of the chance that a draw of
    this size holds the segmentation, given the threshold it had to beat. Draws depend on ``doc_id`` and the text alone: reruns
    and repeated rows agree. A null or empty text gives one sample without pieces. Columns of ``docs`` with the new names are replaced.
    """
    name = _shipped(docs, model_file)
    new = ("sample", "piece_ids", "log_prob", "log_inclusion")
    rows = docs.select(*(c for c in docs.columns if c not in new), F.xxhash64("doc_id").alias("_seed"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_read"))
    keep = rows.columns[:-2]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(SparkFiles.get(name))
        for batch in batches:
            texts, seeds = batch.column(len(keep) + 1).to_pylist(), batch.column(len(keep)).to_numpy().view(np.uint64)
            ends = np.cumsum([len(t) for t in texts]) // _CHARS_AT_ONCE
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if not len(part):
                    continue
                a, b = int(part[0]), int(part[-1]) + 1
                found = sample_batch(lattice, texts[a:b], seeds[a:b], samples)
                row = np.repeat(np.arange(a, b), [len(x) for x in found])
                flat = [x for one in found for x in one]
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(x[0]) for x in flat])]).astype(np.int32)),
                                               pa.array(np.concatenate([x[0] for x in flat])))
                numbers = pa.array(np.concatenate([np.arange(1, len(x) + 1) for x in found]).astype(np.int32))
                columns = [c.take(pa.array(row)) for c in batch.columns[:len(keep)]]
                yield pa.RecordBatch.from_arrays([*columns, numbers, ids, pa.array([x[1] for x in flat], pa.float64()),
                                                  pa.array([x[2] for x in flat], pa.float64())], names=[*keep, *new])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-2]]
                       + ["sample int", "piece_ids array<int>", "log_prob double", "log_inclusion double"])
    return rows.mapInArrow(sampled, schema)


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``piece_ids`` spell; empty for null or no pieces."""
    name = _shipped(rows, model_file)
    keep = [c for c in rows.columns if c != "decoded"]
    at = keep.index("piece_ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceLattice(SparkFiles.get(name)).text
        for batch in batches:
            texts = [b"".join([pieces[i] for i in x.values.to_numpy().tolist()])[1:] if x.is_valid else b"" for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*keep, "decoded"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.select(*keep).mapInArrow(decoded, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "decoded string"]))
