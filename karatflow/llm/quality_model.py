"""A generalised additive model of text quality, with pairwise interactions.

Every measure of a text has a lookup table over its bins, and a few pairs of measures have a table each.  The
tables are learned by cyclic boosting: measures take turns, and each turn adds a shallow tree on one measure (or
one pair) that follows the remaining error.  A score is the sum of one entry from each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.llm.quality_rules import measure
from karatflow.sources.store import materialize

# Inputs of the model, all from the text alone.
MEASURES = {
    "words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_chars, 1)",
    "capitals": "n_capitals / greatest(n_chars, 1)",
    "exclaimed": "n_exclaimed / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_words": "n_distinct_words / greatest(sqrt(n_words), 1)",
}


@dataclass
class AdditiveModel:
    """Bin edges and tables of each measure, and tables of pairs over coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures: bin additions, then the logistic function."""
        total = np.full(len(x), self.intercept)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], x[:, a], side="right"), np.searchsorted(self.coarse[b], x[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton steps of a tree with up to four leaves on ordered bins, from sums of gradients and curvatures."""

    def cut(lo: int, hi: int) -> int:
        left_g, left_h = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
        right_g, right_h = g[lo:hi].sum() - left_g, h[lo:hi].sum() - left_h
        return lo + 1 + int(np.argmax(left_g ** 2 / (left_h + 1) + right_g ** 2 / (right_h + 1)))

    cuts = {0, len(g)}
    for _ in range(2):
        ends = sorted(cuts)
        cuts |= {cut(a, b) for a, b in zip(ends, ends[1:]) if b - a > 1}
    ends, out = sorted(cuts), np.zeros(len(g))
    for a, b in zip(ends, ends[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and Newton steps of the best pair of cuts, one on each axis."""
    best, where = -1.0, (1, 1)
    corner = lambda m: m.cumsum(0).cumsum(1)
    cg, ch = corner(g), corner(h)
    for i in range(g.shape[0] - 1):
        for j in range(g.shape[1] - 1):
            parts = [(c[i, j], c[i, -1] - c[i, j], c[-1, j] - c[i, j], c[-1, -1] - c[i, -1] - c[-1, j] + c[i, j]) for c in (cg, ch)]
            gain = sum(a * a / (b + 1) for a, b in zip(*parts))
            if gain > best:
                best, where = gain, (i + 1, j + 1)
    out = np.zeros_like(g)
    for a in (slice(0, where[0]), slice(where[0], None)):
        for b in (slice(0, where[1]), slice(where[1], None)):
            out[a, b] = g[a, b].sum() / (h[a, b].sum() + 1)
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 30, pairs: int = 4, rate: float = 0.2,
        bins: int = 64, coarse_bins: int = 8) -> AdditiveModel:
    """Learn the tables from rows of measures and labels 0 and 1."""
    if not len(y):
        return AdditiveModel(0.0, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1], [np.zeros(0)] * x.shape[1], {})
    cuts = lambda column, n: np.unique(np.quantile(column, np.arange(1, n) / n))
    edges = [cuts(c, bins) for c in x.T]
    # Most texts share the ordinary values, so coarse bins divide the distinct values instead.
    coarse = [cuts(np.unique(c), coarse_bins) for c in x.T]
    fine = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    wide = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T)]
    share = np.clip(y.mean(), 0.001, 0.999)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    total = np.full(len(y), model.intercept)
    error = lambda: (y - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for k, own in enumerate(fine):
            g, h = error()
            change = rate * step(np.bincount(own, g, len(edges[k]) + 1), np.bincount(own, h, len(edges[k]) + 1))
            model.tables[k] += change
            total += change[own]

    def joint(a: int, b: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cell = wide[a] * shape[1] + wide[b]
        return cell, tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in error())

    gains = {pair: quadrants(*joint(*pair)[1])[0] for pair in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    for _ in range(pair_rounds):
        for pair in chosen:
            cell, sums = joint(*pair)
            change = rate * quadrants(*sums)[1]
            model.pairs[pair] = model.pairs.get(pair, 0) + change
            total += change.ravel()[cell]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  training_rows: int = 50_000) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every document, learned from labelled ones.

    ``labels`` has ``key`` and ``label``.  The model is fitted on about ``training_rows`` labelled documents at most,
    chosen by a hash of their keys, and scores all documents.  Null and empty texts are scored by
    their counts of zero; without any labels every score is 0.5.  Repeated rows get equal scores.
    """
    inputs = [F.expr(e).cast("double").alias(n) for n, e in MEASURES.items()]
    measured = materialize(measure(docs.select(key, F.col(text).alias("text"))).select(key, *inputs), "measures")
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    labelled = measured.join(known, key)
    # Each task sends its share of the sample alone.
    share = min(1.0, training_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int(share * (1 << 32)))
    rows = chosen.select(*MEASURES, "_label", key).toPandas().sort_values([key, "_label", *MEASURES]).drop(columns=key).to_numpy(dtype=float)
    model = fit(rows[:, :-1], rows[:, -1])

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.column_stack([c.to_numpy(dtype=float) for c in columns])))

    return measured.select(key, score(*MEASURES).alias("score"))


def held_out(key: str = "doc_id") -> F.Column:
    """A fixed quarter of the keys, never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score and predicted label of every document, and whether its label was kept out of the training."""
    scored = score_quality(docs, labels.where(~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
