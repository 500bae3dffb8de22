"""Phrases whose words come together more often than chance: exact counts, then a score per language.

Only phrases whose words, and whose shorter phrases, are frequent can be frequent. So the corpus is rewritten once as numbers of frequent words.
Then phrases grow word by word: a trie of the frequent phrases finds, in the corpus, every phrase one word longer that
may still be frequent. Most of those are rare; a trie of the others counts them. A trie is a double array over the bytes of word numbers; all places of a text move through it
together. Pairs, which no shorter phrase rules out, are counted by a shuffle, and so are longer phrases if there are too many for a broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage, slices
from loanlens.operators.cumulative import number_rows

#: Most frequent words that are sent to every task; beyond it texts are rewritten by a join.
MOST_WORDS = 1_000_000
#: Most phrases in one trie; beyond it phrases are counted by a shuffle.
MOST_PHRASES = 500_000
#: Distinct words or phrases that a task holds before it hands them on.
_HELD = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ENDS = ".,;:!?\n\x0b\x0c\r"  # characters that end a piece of text; no phrase crosses them
_LETTERS = bytes.maketrans((_UPPER + _ENDS + "\t").encode(), (_LOWER + "," * len(_ENDS) + " ").encode())


def _words(text: str) -> list[bytes]:
    """Lower-case words of a text, with a comma as a word of its own between pieces."""
    return text.encode().translate(_LETTERS).replace(b",", b" , ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of all words in ``docs`` (``lang``, ``text``)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(b",", None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                                  pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(_words(text.as_py()))
            if sum(map(len, counts.values())) > _HELD:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _rewritten(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``ids``: the numbers of each text's words, with 0 for a rare word, between pieces and at the end."""
    if vocabulary.count() > MOST_WORDS:
        return _rewritten_by_join(docs, vocabulary)
    known: dict[str, dict[bytes, int]] = defaultdict(dict)
    for lang, word, number in zip(*(c.to_pylist() for c in vocabulary.select("lang", "word", "number").toArrow().columns)):
        known[lang][word.encode()] = number
    table = docs.sparkSession.sparkContext.broadcast(dict(known))

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for a, b in slices(batch.column(2).to_numpy()):
                ids, sizes = [], [0]
                for lang, text in zip(langs[a:b], batch.column(1)[a:b].to_pylist()):
                    get = table.value.get(lang, {}).get
                    ids += [get(w, 0) for w in _words(text)]
                    ids.append(0)
                    sizes.append(len(ids))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(ids, pa.int32()))], names=["ids"])

    return docs.select("lang", "text", F.length("text").cast("long")).mapInArrow(rewritten, "ids array<int>")


def _rewritten_by_join(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The same for a vocabulary of any size: words are shuffled to their numbers and back to their texts."""
    ends = "[" + _ENDS + "]"
    words = F.split(F.regexp_replace(F.translate("text", _UPPER, _LOWER), ends, " , "), "[ \t]+")
    texts = cut_lineage(docs.select("lang", "text")).withColumn("row", F.monotonically_increasing_id())
    placed = texts.select("row", "lang", F.posexplode(words).alias("at", "word")).where("word != ''")
    numbered = placed.join(vocabulary.select("lang", "word", "number"), ["lang", "word"], "left")
    pairs = numbered.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("number", F.lit(0)).alias("number")))).alias("words"))
    return pairs.select(F.concat("words.number", F.array(F.lit(0))).alias("ids"))


class PhraseTrie:
    """Double array over phrases of one length, given as distinct rows of word numbers from 1 in ascending order.

    State ``s`` goes on with byte ``b`` to state ``base[s] + b`` if ``check`` names ``s`` there.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        n, self.n_words = phrases.shape
        self.width = max(1, (int(phrases.max(initial=0)).bit_length() + 7) // 8)
        letters = phrases.astype(">u4").view(np.uint8).reshape(n, self.n_words, 4)[:, :, 4 - self.width:].reshape(n, -1).astype(np.int64)
        self.base, self.check, self.end = np.zeros(1 << 12, np.int32), np.full(1 << 12, -1, np.int32), 1
        self.check[0] = -2
        self.random = np.random.default_rng(n)
        state, new = np.zeros(n, np.int64), np.zeros(n, bool)
        new[:1] = True
        for letter in letters.T:
            new[1:] |= letter[1:] != letter[:-1]
            rows = np.flatnonzero(new)
            state = self._place(state[rows], letter[rows])[np.cumsum(new) - 1]
        self.number = np.zeros(len(self.check), np.int32)
        self.number[state] = np.arange(n)

    def _room(self, end: int) -> None:
        self.end = max(self.end, end)
        if self.end + 256 > len(self.check):
            more = max(len(self.check), self.end + 256 - len(self.check))
            self.base, self.check = np.append(self.base, np.zeros(more, np.int32)), np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """New states for all children of one depth; those of a parent lie together."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        size = np.diff(first, append=len(parents))
        states = np.empty(len(parents), np.int64)
        for i in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:  # large families first, while there is room
            mine = slice(first[i], first[i] + size[i])
            tries = self.random.integers(0, self.end, 32)
            fits = np.flatnonzero((self.check[tries[:, None] + letters[mine]] == -1).all(1))
            base = int(tries[fits[0]]) if len(fits) else self.end
            self._room(base + 256 if not len(fits) else base + int(letters[mine][-1]) + 1)
            states[mine] = base + letters[mine]
            self.base[parents[first[i]]], self.check[states[mine]] = base, parents[first[i]]
        only = first[size == 1]
        free = np.flatnonzero(self.check[256:self.end] == -1)[:len(only)] + 256
        start = max(self.end, 256)
        free = np.concatenate([free, np.arange(start, start + len(only) - len(free))])
        self._room(int(free.max(initial=0)) + 1)
        states[only] = free
        self.base[parents[only]], self.check[free] = free - letters[only], parents[only]
        return states

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``ids`` where a phrase begins, and the phrases' numbers."""
        at = np.flatnonzero(ids[:max(0, len(ids) - self.n_words + 1)])
        state = np.zeros(len(at), np.int32)
        for word in range(self.n_words):
            for shift in range(8 * self.width - 8, -8, -8):
                ahead = self.base[state] + ((ids[at + word] >> shift) & 255)
                fits = self.check[ahead] == state
                at, state = at[fits], ahead[fits]
        return at, self.number[state]


def _unique(rows: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of 32-bit numbers and their counts."""
    k = rows.shape[1]
    keys = np.ascontiguousarray(rows, np.int32).view(np.int64 if k == 2 else np.dtype((np.void, 4 * k))).ravel()
    if n is None:
        keys, n = np.unique(keys, return_counts=True)
    else:
        keys, back = np.unique(keys, return_inverse=True)
        n = np.bincount(back, n, len(keys)).astype(np.int64)
    return keys.view(np.int32).reshape(-1, k), n


def _summed(encoded: DataFrame, k: int, rows_of) -> DataFrame:
    """``w1`` to ``wk`` and their number ``n`` over all rows that ``rows_of`` finds in the corpus."""
    names = [f"w{i + 1}" for i in range(k)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _unique(np.concatenate([r for r, _ in held]), np.concatenate([n for _, n in held])) if len(held) > 1 else held[0]

        def batch_of(rows: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(c)) for c in rows.T), pa.array(n)], names=[*names, "n"])

        for batch in batches:
            ids = batch.column(0)
            for a, b in slices(ids.value_lengths().to_numpy()):
                held.append(_unique(rows_of(ids[a:b].flatten().to_numpy())))
            if sum(len(n) for _, n in held) > _HELD:
                held = [merged()]
                if len(held[0][1]) > _HELD // 2:
                    yield batch_of(*held.pop())
        if held:
            yield batch_of(*merged())

    found = encoded.mapInArrow(summed, ", ".join([*(f"{c} int" for c in names), "n long"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _by_shuffle(encoded: DataFrame, k: int) -> DataFrame:
    """``phrase`` and ``n`` of all phrases of ``k`` frequent words."""
    def rows_of(ids: np.ndarray) -> np.ndarray:
        if len(ids) < k:
            return np.zeros((0, k), np.int32)
        rows = np.lib.stride_tricks.sliding_window_view(ids, k)
        return rows[(rows > 0).all(1)]
    return _summed(encoded, k, rows_of).select(F.array(*(f"w{i + 1}" for i in range(k))).alias("phrase"), "n")


def _by_trie(encoded: DataFrame, candidates: np.ndarray) -> DataFrame:
    """``phrase`` and ``n`` of the candidates that occur."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast((PhraseTrie(candidates), candidates))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, phrases = shared.value
        total = np.zeros(len(phrases), np.int64)
        for batch in batches:
            ids = batch.column(0)
            for a, b in slices(ids.value_lengths().to_numpy()):
                total += np.bincount(trie.find(ids[a:b].flatten().to_numpy())[1], minlength=len(total))
        seen = np.flatnonzero(total)
        ends = np.arange(len(seen) + 1, dtype=np.int32) * phrases.shape[1]
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases[seen].ravel())), pa.array(total[seen])], names=["phrase", "n"])

    return encoded.mapInArrow(counted, "phrase array<int>, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _one_longer(encoded: DataFrame, phrases: np.ndarray, min_count: int) -> np.ndarray | None:
    """Phrases that begin and end with one of ``phrases``, one word shorter, and come ``min_count`` times in the corpus; None if there are too many."""
    shared = encoded.sparkSession.sparkContext.broadcast(PhraseTrie(phrases))

    def rows_of(ids: np.ndarray) -> np.ndarray:
        at, number = shared.value.find(ids)
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        return np.stack([number[follows], number[follows + 1]], 1)

    found = cut_lineage(_summed(encoded, 2, rows_of).where(F.col("n") >= min_count).select("w1", "w2"))
    if found.count() > MOST_PHRASES:
        return None
    pairs = np.stack([c.to_numpy() for c in found.toArrow().columns], 1)
    return _in_order(np.concatenate([phrases[pairs[:, 0]], phrases[pairs[:, 1], -1:]], 1))


def _in_order(phrases: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(phrases[np.lexsort(phrases.T[::-1])], np.int32)


def frequent_phrases(encoded: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``phrase`` (word numbers) and ``n`` of all phrases of two words or more that come at least ``min_count`` times."""
    found: list[DataFrame] = []
    for k in range(2, max_words + 1):
        candidates = None
        if found and found[-1].count() <= MOST_PHRASES:
            shorter = found[-1].select("phrase").toArrow()["phrase"].combine_chunks().flatten().to_numpy().reshape(-1, k - 1)
            candidates = _one_longer(encoded, _in_order(shorter), min_count) if len(shorter) else np.zeros((0, k), np.int32)
        if candidates is not None and not len(candidates):
            break
        counted = _by_shuffle(encoded, k) if candidates is None else _by_trie(encoded, candidates)
        found.append(cut_lineage(counted.where(F.col("n") >= min_count)))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``max_words`` words, comes ``a`` >= ``min_count`` times and crosses no punctuation or line end. Its score compares that with
    chance: ``1000 * a * n / (l * r)``, rounded down, where ``l`` and ``r`` count its two parts and ``n`` all words of the language; the cut with the
    lowest score counts, the earliest of equals. A phrase that never stands outside a longer one is left out. Equal scores rank by ``a``, then by
    the phrase. A null text has no words; a null language is ``und``; rows that repeat count each time. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = cut_lineage(count_words(texts))
    vocabulary = cut_lineage(number_rows(words.where(F.col("n") >= min_count), [], ["lang", "word"]).select(
        "lang", "word", "n", (F.col("row_no") + 1).cast("int").alias("number")))
    encoded = cut_lineage(_rewritten(texts, vocabulary))
    longer = frequent_phrases(encoded, min_count, max_words)
    known = longer.unionAll(vocabulary.select(F.array("number").alias("phrase"), "n"))

    shorter = F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))
    swallowed = longer.select(F.explode(shorter).alias("phrase"), "n").distinct()
    kept = longer.join(swallowed, ["phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = kept.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut")).select(
        "*", F.expr("slice(phrase, 1, cut)").alias("left"), F.expr("slice(phrase, cut + 1, size(phrase) - cut)").alias("right"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    langs = vocabulary.select(F.col("number").alias("head"), "lang").join(totals, "lang")
    scored = (cuts.join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
              .join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
              .withColumn("head", F.col("phrase")[0]).join(langs, "head")
              .withColumn("score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")))
    best = scored.groupBy("phrase", "a", "lang", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    spelt = (best.select("*", F.posexplode("phrase").alias("at", "number")).join(vocabulary.select("number", "word"), "number")
             .groupBy("phrase", "a", "lang", "n", "best").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
