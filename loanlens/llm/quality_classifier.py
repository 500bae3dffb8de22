"""Quality classifier from trusted positives and unlabelled text.

Only positives are trusted; everything else counts as unlabelled, good and bad
mixed. The model minimises the non-negative unbiased risk: the loss of the
positives as positives, plus what the unlabelled rows lose as negatives less the
share of that which the positives among them explain, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage
from loanlens.llm.text_counts import COUNTS, text_counts


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and lengths from rows of COUNTS."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64)))
    chars, words = np.maximum(c["word_chars"], 1), np.maximum(c["n_words"], 1)
    share = lambda x, of, full: np.minimum(c[x] / of / full, 1)  # 1 from the share on that marks junk as such
    return np.stack([
        np.minimum(np.log1p(c["n_words"]), 4) / 4, np.minimum(chars / words, 15) / 10, share("n_symbols", words, 0.3),
        share("n_capitals", chars, 0.3), share("n_marks", words, 0.3), share("n_digits", chars, 0.3),
        c["n_distinct_words"] / words, share("n_stutters", words, 0.2), share("n_repeat_words", words, 1),
        share("n_dup_lines", np.maximum(c["n_lines"], 1), 1), c["n_words"] == 0], axis=1)


@dataclass
class PositiveUnlabelledModel:
    """One hidden layer on standardised features; ``score`` is the probability of the positive class."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward((x - self.mean) / self.scale, self.weights)[1], -30, 30)))


def _forward(x: np.ndarray, w: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w[0] + w[1])
    return hidden, hidden @ w[2] + w[3]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16,
                            steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> PositiveUnlabelledModel:
    """Minimise the non-negative risk with logistic loss by full-batch gradient steps."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    x = (both - mean) / scale
    is_positive = np.arange(len(x)) < len(positive)
    rng = np.random.default_rng(7)
    w = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for step in range(1, steps + 1):
        h, z = _forward(x, w)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[~is_positive].mean() - prior * as_negative[is_positive].mean()
        up = np.where(is_positive, prior * (p - 1) / len(positive), 0)
        down = np.where(is_positive, -prior * p / len(positive), p / len(unlabelled))
        # below zero the negative part has overfitted: step back on it alone
        g = up + down if negative_risk >= 0 else -down
        back = np.outer(g, w[2]) * (1 - h * h)
        grads = [x.T @ back + decay * w[0], back.sum(axis=0), h.T @ g + decay * w[2], np.array([g.sum()])]
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad * grad
            w[i] = w[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-9)
    return PositiveUnlabelledModel(mean, scale, w)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000,
                  threshold: float = 0.3, caution: float = 0.05) -> DataFrame:
    """All columns of ``docs`` but ``text`` with ``held_out``, ``score`` and ``predicted`` (1 if score >= threshold).

    ``labels`` has ``doc_id`` and ``quality``; ids whose labels disagree are not trusted.
    Fitting takes at most ``sample_rows`` trusted positives and as many other documents,
    chosen by a hash of their id. The prior is the share of good ids among all labels
    learnt from, less ``caution``: with too high a prior, the positives would explain
    away rare kinds of bad text among the unlabelled rows. Scores depend on the text alone, empty and null texts
    included. Without any trusted positive every score is 0.5. Rows with a
    null doc_id are scored too. Repeated rows score alike; an empty table gives an empty result.
    """
    keep = tuple(c for c in docs.columns if c != "text")
    rows = cut_lineage(text_counts(docs, keep))
    learnt = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("label")))
    share = learnt.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    counts = [F.col(c) for c in COUNTS]
    pool = (rows.where(~held_out(F.col("doc_id"))).join(learnt, F.col("doc_id") == F.col("labelled_id"), "left")
            .select(*counts, F.coalesce(F.col("label") == 1, F.lit(False)).alias("trusted"), F.xxhash64("doc_id").alias("turn")))
    sizes = pool.agg(F.count("*").alias("all"), F.count_if("trusted").alias("trusted")).first()

    def pick(which: Column, size: int) -> np.ndarray:
        # a share of the hashes with about twice the rows wanted, so tasks send no more than that between them
        share = int(min(1.0, (2 * sample_rows + 100) / max(size, 1)) * 1_000_000)
        drawn = pool.where(which & (F.pmod("turn", F.lit(1_000_000)) < share))
        return drawn.orderBy("turn", *COUNTS).limit(sample_rows).select(*COUNTS).toPandas().to_numpy()

    positive = pick(F.col("trusted"), sizes["trusted"])
    # any document may be unlabelled text, trusted ones included: the risk expects the corpus as it is
    unlabelled = pick(F.lit(True), sizes["all"])
    model = None
    if len(positive):
        model = fit_positive_unlabelled(features(positive), features(unlabelled), float(np.clip(share - caution, 0.05, 0.95)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = features(batch[list(COUNTS)].to_numpy())
            yield batch[list(keep)].assign(score=model.score(x) if model else 0.5)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep] + ["score double"])
    return (rows.mapInPandas(scored, schema).withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
