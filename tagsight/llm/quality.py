"""Quality scores by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Every class is a normal distribution over them, whose
covariance is shrunk towards its diagonal and towards the classes' common one. A text's evidence is the difference
of the two log densities, found with Cholesky factors that are computed once. Spark sums up means, products and the
calibration's histogram over all labelled rows; only these sums reach the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.session import ship_package

STATISTICS = [
    "characters", "word_length", "word_length_spread", "upper_case", "digits", "white_space", "symbols", "non_ascii",
    "distinct_words", "repeated_lines", "words_per_line", "sentence_ends", "symbols_in_words", "frequent_word", "byte_entropy",
]
BINS = 400


def _logit(share: float) -> float:
    return float(np.log((share + 0.002) / (1.002 - share)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text: logarithms of sizes, log-odds of shares; null counts as empty."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    total = max(1, len(raw))
    words = raw.split()
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    frequency: dict[bytes, int] = {}
    for word in words:
        frequency[word] = frequency.get(word, 0) + 1
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = counts / total
    letters = shares[65:91].sum() + shares[97:123].sum() + shares[128:].sum()
    digits, space = shares[48:58].sum(), shares[[9, 10, 11, 12, 13, 32]].sum()
    present = shares[shares > 0]
    n = max(1, len(words))
    return [
        float(np.log1p(len(raw))),
        float(np.log1p(lengths.mean())),
        float(np.log1p(lengths.std())),
        _logit(shares[65:91].sum() / max(letters, 1e-9) if letters else 0),
        _logit(digits),
        _logit(space),
        _logit(max(0.0, 1 - letters - digits - space - shares[[44, 46]].sum())),
        _logit(shares[128:].sum()),
        _logit(len(frequency) / n) + 0.3 * float(np.log1p(len(words))),
        _logit(1 - len(set(lines)) / max(1, len(lines))),
        float(np.log1p(len(words) / max(1, len(lines)))),
        _logit(min(1, (counts[46] + counts[33] + counts[63]) / n)),
        _logit(min(1, len(re.findall(rb"[^\w\s.,\x80-\xff]+", raw)) / n)),
        _logit(max(frequency.values(), default=0) / n),
        float(-(present * np.log2(present)).sum()),
    ]


def text_statistics(text: str) -> Column:
    """:func:`statistics` of a text column."""

    @F.pandas_udf("array<double>")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(value) for value in texts], dtype=object)

    return apply(text)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of classes 0 and 1, and the calibration line."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0."""
        density = [-0.5 * (((x - m) @ f.T) ** 2).sum(1) - 0.5 * d for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return density[1] - density[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * squash(self.evidence(x)) + self.offset, -40, 40)))


def squash(evidence: np.ndarray) -> np.ndarray:
    """Signed logarithm: far from both classes, densities differ by hundreds."""
    return np.sign(evidence) * np.log1p(np.abs(evidence))


def _moments(labelled: DataFrame, size: int) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, mean and covariance of each class, from sums over all rows."""
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = labelled.groupBy("y").agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p"))
    found = {}
    for row in sums.collect():
        mean, second = np.array(row.s) / row.n, np.zeros((size, size))
        for (i, j), value in zip(pairs, row.p, strict=True):
            second[i, j] = second[j, i] = value / row.n
        found[row.y] = (row.n, mean, second - np.outer(mean, mean))
    return found


def fit(labelled: DataFrame, shrink_common: float = 0.1, shrink_diagonal: float = 0.1) -> QualityModel | None:
    """Fit on rows of ``x`` (statistics) and ``y`` (0 or 1); None unless both classes occur."""
    size = len(STATISTICS)
    classes = _moments(labelled, size)
    if set(classes) != {0, 1}:
        return None
    rows = sum(n for n, _, _ in classes.values())
    common = sum(n * c for n, _, c in classes.values()) / rows
    means, factors, log_dets = [], [], []
    for _, mean, own in (classes[0], classes[1]):
        mixed = (1 - shrink_common) * own + shrink_common * common
        mixed = (1 - shrink_diagonal) * mixed + shrink_diagonal * np.diag(np.diag(mixed)) + 1e-4 * np.eye(size)
        lower = np.linalg.cholesky(mixed)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    model = QualityModel(np.array(means), np.array(factors), np.array(log_dets))
    model.slope, model.offset = _calibrate(labelled, model)
    return model


def _calibrate(labelled: DataFrame, model: QualityModel) -> tuple[float, float]:
    """A logistic line through the evidence of all labelled rows, from a histogram of it."""

    @F.pandas_udf("int")
    def binned(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip(squash(model.evidence(np.stack(x))) * 20 + BINS // 2, 0, BINS - 1).astype("int32"))

    counts = labelled.groupBy(binned("x").alias("bin"), "y").count().collect()
    at = np.array([(r.bin + 0.5 - BINS // 2) / 20 for r in counts])
    y, n = np.array([float(r.y) for r in counts]), np.array([float(r["count"]) for r in counts])
    line, design = np.array([1.0, 0.0]), np.stack([at, np.ones(len(at))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (n * (p - y)) + 0.01 * (line - [1, 0])
        bend = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        move = np.linalg.solve(bend, slope)
        line -= np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-8:
            break
    return float(max(line[0], 0.01)), float(line[1])


def score(statistics: Column, model: QualityModel | None) -> Column:
    """Probability of class 1 for a vector of statistics; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x)) if len(x) else np.zeros(0))

    return apply(statistics)


def quality_scores(docs: DataFrame, labels: DataFrame, train_on: Column, table: str, cut: float = 0.3) -> DataFrame:
    """Each document's quality, learned from the labelled documents for which ``train_on`` holds.

    The statistics of all texts are written to ``table`` once, so texts are read a single time. Each row of ``docs``
    gives one row; labels other than 0 and 1 are left out, and null or empty texts are scored like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs.select("doc_id", train_on.alias("train"), text_statistics("text").alias("x")).write.parquet(table)
    measured = spark.read.parquet(table)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("y"))
    model = fit(measured.where("train").join(known, "doc_id").select("x", "y"))
    scored = measured.select("doc_id", (~F.col("train")).alias("held_out"), score(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))
