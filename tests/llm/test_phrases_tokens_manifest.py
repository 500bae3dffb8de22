"""Phrase mining, token files and the Merkle manifest against plain Python over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import merkle_manifest, phrase_mining
from loanlens.llm.merkle_manifest import record_digest, verify_claims
from loanlens.llm.phrase_mining import PhraseTrie, mine_phrases
from loanlens.llm.token_files import HuffmanCode, code_lengths, pack, read_token_files, unpack, write_token_files

SCHEMA = "doc_id long, lang string, text string, rank int"
ODD = ["", None, " ", "a  b", " a", "a \n\nb. ", "x <|endoftext|> y", "don't 's  't", "a\x85 b　c ​ d", "é 1 22  3\t!", "w" * 5000]


def _texts(n: int) -> list[tuple]:
    pick = random.Random(5)
    words = "the cat sat on The mat in new york city today, a.b;c".split() + ["One two three four five", "a\tb"]
    rows = [(i, pick.choice(["en", "en", "de", None]), " ".join(pick.choices(words, k=pick.randint(0, 40))), 1) for i in range(n)]
    return rows + [(n + i, "en", text, None) for i, text in enumerate(ODD)] + [(None, "de", "new york city", 1), (3, "en", "new york", 2), (3, "en", "new york", 2)]


def _phrases(rows: list[tuple], least: int, longest: int) -> list[tuple]:
    found, total, out = defaultdict(Counter), Counter(), []
    for _, lang, text, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:50])]
    return sorted(out)


@pytest.mark.parametrize("words, phrases", [(10**6, 10**6), (3, 10**6), (10**6, 20)])
def test_phrases_match_plain_counts_with_and_without_broadcasts(spark, monkeypatch, words, phrases):
    monkeypatch.setattr(phrase_mining, "MOST_WORDS", words)
    monkeypatch.setattr(phrase_mining, "MOST_PHRASES", phrases)
    rows = _texts(150)
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=4, top=50)
    expected = _phrases(rows, 4, 5)
    assert sorted(map(tuple, got.collect())) == expected
    assert max(len(r[2].split()) for r in expected) == 5


def test_rare_longer_phrases_are_not_counted_by_a_shuffle(spark, monkeypatch):
    """All pairs of six made-up words are frequent, most of the longer phrases are not."""
    shuffled, original = [], phrase_mining._by_shuffle
    monkeypatch.setattr(phrase_mining, "_by_shuffle", lambda encoded, k: shuffled.append(k) or original(encoded, k))
    monkeypatch.setattr(phrase_mining, "MOST_PHRASES", 50)
    pick = random.Random(2)
    rows = [(i, "en", " ".join(pick.choices("uvwxyz", k=50) + ["x y z w"]), 1) for i in range(50)]
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=30, top=100)
    assert sorted(map(tuple, got.collect())) == [r for r in _phrases(rows, 30, 5) if r[1] <= 100]
    assert shuffled == [2]


def test_no_phrases_without_documents_or_frequent_words(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, "en", "a b a b", 1)], SCHEMA)).count() == 0


def test_trie_finds_phrases_with_large_word_numbers():
    pick = np.random.default_rng(3)
    ids = pick.choice([0, 1, 2, 255, 256, 257, 70_000], 5000).astype(np.int32)
    phrases = np.unique(pick.choice([1, 2, 255, 256, 257, 70_000], (60, 3)), axis=0).astype(np.int32)
    at, number = PhraseTrie(phrases).find(ids)
    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    expected = [(i, known[tuple(ids[i:i + 3].tolist())]) for i in range(len(ids) - 2) if tuple(ids[i:i + 3].tolist()) in known]
    assert list(zip(at.tolist(), number.tolist())) == expected


@pytest.mark.parametrize("longest", [4, 6, 20])
def test_codes_are_complete_within_their_limit_and_decode(longest):
    pick = np.random.default_rng(longest)
    ids = np.minimum(pick.geometric(0.35, 20_000), 14).astype(np.uint32)
    tokens, counts = np.unique(ids, return_counts=True)
    bits = code_lengths(counts, longest)
    assert bits.max() <= longest and (2.0 ** -bits).sum() == 1
    code, sizes = HuffmanCode(tokens.astype(np.int64), bits), np.array([1, 255, 256, 257, 9000, 10_231])
    buffer, n_bytes, checkpoints = pack(ids, sizes, *code.writer())
    assert (unpack(buffer, np.cumsum(n_bytes) - n_bytes, sizes, checkpoints, *code.reader()) == ids).all()


def test_token_files_give_back_the_ids_of_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows, tokenizer = _texts(60), Tokenizer.from_file(path)
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, 2, str(tmp_path / "files"))
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in got]
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    expected = [(r[0], [*tokenizer.encode(r[2] or "", add_special_tokens=False).ids, 2]) for r in rows]
    assert sorted(map(repr, zip((r["doc_id"] for r in got), ids))) == sorted(map(repr, expected))
    write_token_files(spark.createDataFrame([], SCHEMA), path, 2, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], fan_out: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i:i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    return levels


@pytest.mark.parametrize("block", [4, 4096])
def test_proofs_match_a_tree_built_in_one_piece(spark, monkeypatch, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK", block)
    rows = _texts(70)
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", record_digest("doc_id", "text"))
    # made up: every fifth record claims another text than it has
    claims = leaves.withColumn("claimed", F.when(F.col("doc_id") % 5 == 0, record_digest("doc_id", F.lit("forged"))))
    got = verify_claims(claims, "lang", "doc_id")
    written = [(r[1], r[0], _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))) for r in rows]
    trees = {lang: _tree([leaf for _, _, leaf in sorted((r for r in written if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))], 2)
             for lang in (None, "de", "en")}
    top = _tree([t[-1][0] for t in trees.values()], 2)
    expected = []
    for number, tree in enumerate(trees.values()):
        for i, leaf in enumerate(tree[0]):
            siblings = []
            for levels, at in ((tree, i), (top, number)):
                for level in levels[:-1]:
                    siblings += [d for j, d in enumerate(level[at // 2 * 2:at // 2 * 2 + 2]) if j != at % 2]
                    at //= 2
            expected.append((leaf, tree[-1][0], top[-1][0], _sha(*siblings)))
    out = got.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in out) == sorted(expected)
    assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 5 != 0) for r in out)
    assert got.columns == ["doc_id", "lang", "text", "rank", "leaf", "subroot", "root", "folded_root", "proof_sha256", "verified"]


def test_manifest_without_records_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string, claimed string")
    assert verify_claims(none, "lang", "doc_id").count() == 0
