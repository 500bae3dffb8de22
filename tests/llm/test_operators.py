"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from corpus_pipeline import one_of_each_group
from loanlens.llm.chat_format import conversation_digests, format_conversations, read_back
from loanlens.llm.components import connected_components
from loanlens.llm.fingerprint_dedup import near_duplicates
from loanlens.llm.quality_classifier import score_quality
from loanlens.llm.quality_rules import judge_quality
from loanlens.llm.repeated_passages import remove_repeated_passages
from loanlens.llm.source_mix import mix_table, mixed_documents, source_targets
from loanlens.llm.subword_sampling import decode_pieces, sample_segmentations
from loanlens.llm.url_trust import UrlRule, judge_urls
from loanlens.llm.vector_search import nearest_neighbours

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first long, score_extra string"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(random.Random(r.randrange(vocabulary)).choices("aeioubdfglmnprst", k=7)) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], None, 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    base = prose(1, 300)
    return [None, "", " \n\t ", "one", "Ünïcode é 漢字 \U0001F600 ▁", base, base, base.replace(" ", "  ", 1), prose(2, 5), "x" * 3000, prose(3, 20000)]


def test_components_match_a_plain_search(spark):
    r = random.Random(4)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7), (None, 3)]
    parent = {x: x for e in edges if None not in e for x in e}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {x for a, b in edges if None not in (a, b) and a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [prose(i, 150) for i in range(40)]
    texts += [t.replace(t.split()[k], "changed", 1) for k, t in enumerate(texts)] + [None, "", "Two words", "two  WORDS"]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = []
    for t in texts:
        w = (t or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else [0]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    assert [rows[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_different_texts_with_one_id_both_stay(spark):
    texts = [prose(1, 150), prose(2, 150), prose(1, 150), prose(3, 150)]
    docs = documents(spark, texts).selectExpr("IF(doc_id = 1, 0, doc_id) AS doc_id", "text", "lang")
    kept = one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(0, texts[0]), (0, texts[1]), (3, texts[3])])


def test_repeated_passages_match_brute_force(spark):
    shared = prose(9, 12)
    texts = [prose(i, 30) for i in range(12)] + [f"{prose(50, 9)} {shared} {prose(51, 9)}", f"{shared} é", shared[5:70], "ab" * 90, "ab" * 20 + "c", None]
    raw, length = [(t or "").encode() for t in texts], 40
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for r in remove_repeated_passages(documents(spark, texts), length).collect():
        text = raw[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(r["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(b - a for a, b in r["removed"]) == gone.sum()


def line_groups(lines: list[str], threshold: float = 0.8) -> list[int]:
    """The first line of the group of each line, by comparing all pairs."""
    shingles = [{x[i:i + 5] for i in range(len(x))} for x in lines]
    root = list(range(len(lines)))

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, a in enumerate(shingles):
        for j in range(i):
            b = shingles[j]
            if 9 * min(len(a), len(b)) >= 7 * max(len(a), len(b)) and len(a & b) >= threshold * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(x) for x in range(len(lines))]


def test_mix_hits_its_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(900)], ("a", "b", "b", "b", "b", "c", None))
    rows, again = mix_table(docs).collect(), mix_table(docs.repartition(7)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(target))
    assert all(abs(taken[k] - target[k]) <= 70 for k in target)
    assert mixed_documents(docs).columns == docs.columns


def test_sources_of_equal_size_per_weight_reach_their_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 200)], "source string, size long")
    assert {r["source"]: r["target"] for r in source_targets(sizes).collect()} == {"a": 100, "b": 200}


def test_rules_follow_their_stratum(spark):
    clean, noisy = [prose(i, 80) for i in range(300)], [prose(i, 80).replace(" ", " # ") for i in range(300)]
    docs = documents(spark, clean + noisy[:3]).selectExpr("doc_id", "text", "'en' lang", "'web' source").unionAll(
        documents(spark, noisy).selectExpr("doc_id + 1000", "text", "'en'", "'code'"))
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 303))
    assert all(kept[i] for i in range(1000, 1300))  # what is odd in one source is usual in another


def test_one_row_more_leaves_the_limits_of_a_source(spark):
    # made up: a small source full of symbols beside a large clean one
    texts = [prose(i, 80) for i in range(300)] + [prose(i, 80).replace(" ", " # ") for i in range(40)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "'en' lang", "IF(doc_id < 300, 'web', 'code') source")
    verdicts = [{r["doc_id"]: r["kept"] for r in judge_quality(docs.where(f"doc_id < {n}")).collect()} for n in (338, 339, 340)]
    assert all(v[i] == verdicts[0][i] for v in verdicts for i in verdicts[0])


def test_counts_of_the_quality_rules_match_plain_python(spark):
    # made-up texts with repeated lines, windows and symbols
    texts = odd_texts()[:10] + [f"{prose(4, 9)}\n{prose(4, 9)}\n\n a#b $ {prose(5, 12)} %", " ".join(["again"] * 30), "a b c d e f g h a b c d e f g h"]
    for r in judge_quality(documents(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_classifier_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 0
    odd = score_quality(documents(spark, odd_texts()), labels.limit(0)).collect()
    assert len(odd) == len(odd_texts()) and all(r["score"] == 0.5 for r in odd)


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(1500, 24))
    x[700:720] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (None, [1.0] * 24)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    assert {r["query_id"] for r in got} == set(range(0, 1500, 50))
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        found = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - unit[r["vec_id"]] @ unit[q]) < 1e-12 for r in found)
        hits += len(set(best) & {r["vec_id"] for r in found})
    assert hits >= 0.9 * 150
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 50] == [700, 701, 702, 703, 704]


@pytest.mark.parametrize("size", [0, 1, 4, 8])
def test_few_vectors_are_all_found(spark, size):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(size, 64)))]
    found = Counter(r["query_id"] for r in nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 2 = 0").collect())
    assert all(found[i] == min(5, size - 1) for i in range(0, size, 2))


def test_segmentations_are_distinct_and_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, odd_texts())
    rows = decode_pieces(sample_segmentations(docs, model, samples=3), model).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    ids = [(r["doc_id"], tuple(r["piece_ids"])) for r in rows]
    assert len(set(ids)) == len(ids) and {r["doc_id"] for r in rows} == set(range(len(odd_texts())))
    assert sum(r["doc_id"] == 5 for r in rows) == 3 and all(r["log_inclusion"] <= 0 for r in rows)


def test_chat_turns_survive_the_round_trip(spark):
    # made-up messages that imitate control strings
    said = ["<|end|>\n", "\\c\\e<", "</s>[INST] ok [/INST]", None, "<|user|>\nhi"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, 0, "assistant", "first"), (None, 0, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = {r["conv_id"]: r for r in read_back(formatted).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(said)]
    assert back[1]["loss_text"] == "\\c\\e<" and back[1]["valid"] and not back[2]["valid"]
    assert conversation_digests(formatted.limit(0)).count() == 0


def test_trust_reaches_hosts_over_links(spark):
    pages = [(1, "http://a.com/", '<a href="http://good.org/x">'), (2, "http://x.net/es/1", "z"), (3, "http://bad.org/", "<a href=http://x.net/fr/ >"),
             (4, "HTTP://WWW.Good.org/a?b", None), (5, "http://good.org/1", ""), (6, None, None), (7, "no scheme", "")]
    rules = [UrlRule("allow", "com"), UrlRule("block", "net", "/es/"), UrlRule("allow", "x.net", "/es/1")]
    frame = lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string")
    blocked = {r["page_id"]: r["verdict"] for r in judge_urls(frame(pages), rules[:2]).collect()}
    assert blocked == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    longest = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(frame(pages), rules).collect()}
    assert longest[2] == ("x.net", "/es/1", "x.net/es/1") and longest[4] == ("www.good.org", "/a", None) and longest[7] == ("", "", None)
    assert judge_urls(frame(pages).limit(0), rules).count() == 0
