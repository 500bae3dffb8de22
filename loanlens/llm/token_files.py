"""Token ids of a corpus as compressed files: one code for the whole corpus, documents that decode by themselves.

``write_token_files`` tokenises every text once, counts all ids and gives each id a canonical Huffman code of limited length.
The folder it writes holds

* ``code``: ``token`` and ``bits``, the length of its code. Canonical codes follow from the lengths alone.
* ``documents``: one row per document in ascending ``doc_id`` order, with ``part`` and ``offset`` (ids before it in its part),
  ``n_tokens``, ``payload`` (the codes, most significant bit first) and ``checkpoints``, the bit offsets
  of every ``RUN``-th id after the first. Decoding can begin at any of them.
* ``parts``: the number of ids before each part.

``read_token_files`` looks codes up in a table and decodes all runs of a batch side by side.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import ranges, slices
from loanlens.session import remove_own_dir

#: Longest code, unless there are too many ids for it. The decoding table has two to this power entries.
LONGEST = 20
#: Ids between two checkpoints of a document.
RUN = 256
#: Words that an encoder remembers before it starts anew.
_REMEMBERED = 1 << 21
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Ids of whole texts, the same as the tokenizer gives, with repeated words looked up.

    A byte-level tokenizer with its own split pattern always cuts before a single space between two other characters, so
    what lies between such cuts can be encoded once and remembered. Any other tokenizer encodes each text in one go.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        split = config.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                        and not config.get("normalizer") and not config.get("post_processor") and not config.get("truncation")
                        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in config["added_tokens"]))
        if self.by_word:  # every letter of such a vocabulary stands for one byte
            self.n_bytes = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.n_bytes[i] = len(token)
            for token in config["added_tokens"]:
                self.n_bytes[token["id"]] = len(token["content"].encode())
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.first, self.size, self.odd = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: list[str]) -> None:
        """Remember the ids of new words. The key of a text's first word begins with a space; all others stand for a space and the word."""
        first = [k for k in keys if k[:1] == " "]
        odd = [k for k in keys if not k or k[:1] != " " and (k[0].isspace() or k[-1].isspace())]
        plain = list(set(keys).difference(first, odd))
        found = self._encode([k[1:] for k in first] + [" " + k for k in odd])
        sizes = [np.array([len(x) for x in found], np.int64)]
        for a in range(0, len(plain), 200):  # as one text, which is faster; each word ends where its bytes end
            some = plain[a:a + 200]
            ids, = self._encode([" " + " ".join(some)])
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(k.encode()) + 1 for k in some])) + 1
            found.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        size = np.concatenate(sizes)
        self.number.update(zip(first + odd + plain, range(len(self.size), len(self.size) + len(size))))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.odd = np.append(self.odd, np.array([k[-1].isspace() and k != " " for k in first] + [True] * len(odd) + [False] * len(plain), bool))
        self.ids = np.concatenate([self.ids, *found])

    def _numbers(self, split: list[list[str]]) -> np.ndarray:
        keys = [w for words in split for w in words]
        self._learn(list(set(keys).difference(self.number)))
        return np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if not self.by_word:
            found = self._encode(texts)
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        if len(self.number) > _REMEMBERED or len(self.ids) > 8 * _REMEMBERED:
            self._forget()
        split = [text.split(" ") for text in texts]
        for words in split:
            words[0] = " " + words[0]
        number = self._numbers(split)
        if self.odd[number].any():  # other white space beside a space: some cuts were wrong
            for i in np.unique(np.repeat(np.arange(len(split)), [len(w) for w in split])[self.odd[number]]):
                split[i] = _BETWEEN_WORDS.split(texts[i])
                split[i][0] = " " + split[i][0]
            number = self._numbers(split)
        size = self.size[number]
        total = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, split)])]
        return self.ids[ranges(self.first[number], size)], np.diff(total)


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which keeps the words of earlier tasks."""
    return TextEncoder(path)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best prefix code whose codes have at most ``longest`` bits (package-merge); counts are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    alone = merged = counts[order]
    levels = [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([alone, pairs])
        by = np.argsort(both, kind="stable")
        merged = both[by]
        levels.append(by < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical codes of ``tokens`` from their lengths: shorter codes first, equal lengths by token."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray) -> None:
        order = np.lexsort([tokens, bits])
        self.tokens, self.bits = tokens[order].astype(np.uint32), bits[order].astype(np.int64)
        self.longest = int(self.bits[-1]) if len(bits) else 1
        share = 1 << (self.longest - self.bits)
        self.codes = (np.cumsum(share) - share) >> (self.longest - self.bits)

    def writer(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by token."""
        code, size = np.zeros((2, int(self.tokens.max(initial=0)) + 1), np.int64)
        code[self.tokens], size[self.tokens] = self.codes, self.bits
        return code, size

    def reader(self) -> tuple[np.ndarray, np.ndarray]:
        """Token and length by the next ``longest`` bits."""
        share = 1 << (self.longest - self.bits)
        table = np.zeros(1 << self.longest, np.uint32), np.ones(1 << self.longest, np.uint8)
        table[0][:share.sum()], table[1][:share.sum()] = np.repeat(self.tokens, share), np.repeat(self.bits, share)
        return table


def pack(ids: np.ndarray, n_tokens: np.ndarray, code: np.ndarray, size: np.ndarray) -> tuple[bytes, np.ndarray, list[np.ndarray]]:
    """The documents' codes in one buffer, the bytes of each document, and its checkpoints. No document is empty."""
    bits, last = size[ids], np.cumsum(n_tokens)
    ends = np.cumsum(bits)
    doc_bits = np.diff(ends[last - 1], prepend=0)
    n_bytes = -(-doc_bits // 8)
    within = ends - bits - np.repeat(ends[last - 1] - doc_bits, n_tokens)
    at = within + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, n_tokens)
    # every code lies in two neighbouring words of 32 bits; no two codes share a bit, so sums put them together
    spread, word = code[ids] << (64 - bits - (at & 31)).astype(np.int64), at >> 5
    spread, n_words = spread.view(np.uint64), int(n_bytes.sum() // 4 + 2)
    words = np.bincount(word, (spread >> np.uint64(32)).astype(np.float64), n_words)
    words += np.bincount(word + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    return words.astype(">u4").tobytes(), n_bytes, [within[b - n:b][RUN::RUN] for b, n in zip(last, n_tokens)]


def unpack(buffer: bytes, first_byte: np.ndarray, n_tokens: np.ndarray, checkpoints: list[np.ndarray],
           token: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ids of all documents, one after the other. Every run between checkpoints advances by one id at a time."""
    n_runs = -(-n_tokens // RUN)
    at = np.concatenate([np.concatenate([[0], c]) for c in checkpoints]).astype(np.int64) + np.repeat(first_byte * 8, n_runs)
    number = ranges(np.zeros(len(n_runs), np.int64), n_runs)
    length = np.minimum(np.repeat(n_tokens, n_runs) - number * RUN, RUN)
    out_at = np.cumsum(length) - length
    order = np.argsort(-length, kind="stable")
    at, out_at, length = at[order], out_at[order], length[order]
    words = np.ndarray(len(buffer) + 1, ">u4", buffer + b"\0\0\0\0", strides=(1,))
    down = np.int64(32 - int(len(token) - 1).bit_length())
    out = np.empty(n_tokens.sum(), np.uint32)
    for step in range(int(length[0]) if len(length) else 0):
        alive = np.searchsorted(-length, -step)
        here = at[:alive]
        ahead = ((words[here >> 3].astype(np.int64) << (here & 7)) & 0xFFFFFFFF) >> down
        out[out_at[:alive] + step] = token[ahead]
        here += size[ahead]
    return out


def _bytes(buffer: bytes, sizes: np.ndarray) -> pa.Array:
    """``buffer`` cut into values of the given sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(buffer)])


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian) of every text, closed by ``end_id``."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file.rstrip("/"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(np.array([len(t) for t in texts], np.int64)):
                ids, n = encoder(texts[a:b])
                ids = np.insert(ids, np.cumsum(n), end_id)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(n + 1), _bytes(ids.astype("<u4").tobytes(), (n + 1) * 4)],
                                                 names=["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(encoded, f"doc_id {kind}, n_tokens long, ids binary")


def count_tokens(encoded: DataFrame) -> DataFrame:
    """``token`` and ``n`` over all ``ids``; one row per id of the vocabulary at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    return encoded.select("ids").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _packed(encoded: DataFrame, code: HuffmanCode) -> DataFrame:
    spark = encoded.sparkSession
    table = spark.sparkContext.broadcast(code.writer())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for a, b in slices(sizes):
                ids = np.frombuffer(b"".join(batch.column(2)[a:b].to_pylist()), "<u4")
                buffer, n_bytes, checkpoints = pack(ids, sizes[a:b], *table.value)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array(checkpoints, pa.list_(pa.int64())),
                                                  _bytes(buffer, n_bytes)], names=["doc_id", "n_tokens", "checkpoints", "payload"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(packed, f"doc_id {kind}, n_tokens long, checkpoints array<long>, payload binary")


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows that lie in order within and across partitions, with their ``part`` and the ids before them in it."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            offset = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part, np.int32)), pa.array(offset), *batch.columns],
                                             names=["part", "offset", *batch.schema.names])

    return rows.mapInArrow(numbered, "part int, offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Write the ids of every whole text of ``docs`` (``doc_id``, ``text``) to ``folder``, in ascending ``doc_id`` order.

    ``end_id`` closes each document, so a null or empty text has that id alone. Rows with a null ``doc_id`` come first; rows that share
    one are documents of their own, in an order that depends on their ids only. Other columns are ignored. Without documents,
    the tables are written without rows.
    """
    spark = docs.sparkSession
    encode_texts(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    counts = count_tokens(encoded).toPandas()  # one row per id of the vocabulary
    bits = code_lengths(counts["n"].to_numpy(), max(LONGEST, len(counts).bit_length()))
    code = HuffmanCode(counts["token"].to_numpy(np.int64), bits)
    spark.createDataFrame(pa.table({"token": code.tokens.astype(np.int64), "bits": code.bits.astype(np.int32)})).coalesce(1).write.parquet(f"{folder}/code")
    order = ["doc_id", "n_tokens", F.xxhash64("payload")]  # the last two spread rows that share an id
    _packed(encoded, code).write.option("compression", "none").parquet(f"{folder}/packed")
    remove_own_dir(spark, f"{folder}/encoded")
    in_order = spark.read.parquet(f"{folder}/packed").repartitionByRange(*order).sortWithinPartitions(*order)
    _numbered(in_order).write.option("compression", "none").parquet(f"{folder}/documents")
    remove_own_dir(spark, f"{folder}/packed")
    sums = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    lengths = spark.read.parquet(f"{folder}/code").toPandas()
    table = spark.sparkContext.broadcast(HuffmanCode(lengths["token"].to_numpy(np.int64), lengths["bits"].to_numpy(np.int64)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, size = table.value.reader()
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for a, b in slices(sizes):
                parts, n = batch.column(4)[a:b].to_pylist(), sizes[a:b]
                n_bytes = np.array([len(p) for p in parts], np.int64)
                runs = [c.values.to_numpy() for c in batch.column(3)[a:b]]
                ids = unpack(b"".join(parts), np.cumsum(n_bytes) - n_bytes, n, runs, token, size)
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:3]), _bytes(ids.astype("<u4").tobytes(), n * 4)],
                                                 names=["doc_id", "start", "n_tokens", "ids"])

    rows, parts = spark.read.parquet(f"{folder}/documents"), spark.read.parquet(f"{folder}/parts")
    placed = rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "checkpoints", "payload")
    return placed.mapInArrow(decoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")
