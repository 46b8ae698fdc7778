"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its letter n-grams, which are hashed into buckets; a linear softmax over
that average gives the language. Both layers are trained together by stochastic gradient descent on the driver, on a
bounded sample. After training, each bucket needs only its contribution to every language, so applying the model is
one table lookup for each n-gram.

Confidence is calibrated on texts kept out of the training: a temperature, and the confidence below which a
prediction is rejected. It only compares the learned languages with each other. So that texts in other languages are
rejected too, however few were learned, a text's n-grams must also be about as usual in its language as those of the
texts kept out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import ship_package

UNKNOWN = "und"
PARTS = 64
BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
# So many average n-grams are added to each text, as a few n-grams say little about how usual a text is.
DOUBT = 50
# ASCII characters that are no letters separate words.
SEPARATE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def subwords(text: str) -> np.ndarray:
    """Bucket numbers of the byte n-grams of a text's words, in lower case, each word with a blank on both sides."""
    words = b" " + b" ".join(text.lower().encode().translate(SEPARATE).split()) + b" "
    codes = np.frombuffer(words, np.uint8).astype(np.uint32)
    found, rolling = [], codes
    for order in range(2, max(ORDERS) + 1):
        if len(rolling) < 2:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) ^ codes[order - 1 :]
        if order in ORDERS:
            found.append((rolling * np.uint32(0x9E3779B1)) >> np.uint32(16))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    """``weights``: each bucket's contribution to every language's logit, then how usual it is in every language.

    The latter is the logarithm of its share in the language's n-grams, less the average over these n-grams.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_confidence: float = 0.0
    least_usual: float = -np.inf

    def judge(self, buckets: np.ndarray) -> tuple[int, float, bool]:
        """The best language's number, its probability, and whether it is accepted."""
        # long texts in parts, as each n-gram takes a row of weights
        sums = sum(self.weights.take(buckets[i : i + 65_536], axis=0).sum(0) for i in range(0, len(buckets), 65_536))
        logits, usual = np.split(sums, 2)
        chances = _softmax((logits / max(1, len(buckets)) + self.bias) / self.temperature)
        best = int(chances.argmax())
        accepted = chances[best] >= self.least_confidence and usual[best] / (len(buckets) + DOUBT) >= self.least_usual
        return best, float(chances[best]), bool(accepted)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], langs: list[str], size: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on all texts but every fifth, which calibrates the confidence."""
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    counted = [np.unique(subwords(t), return_counts=True) for t in texts]
    target = np.array([languages.index(x) for x in langs], int)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    fitted = np.array([i for i in range(len(texts)) if (i % 5 or len(texts) < 50) and len(counted[i][0])], int)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            buckets, counts = counted[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ output + bias)
            error[target[i]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embeddings[buckets] -= step * len(buckets) ** 0.5 * share[:, None] * back
    share = np.full((BUCKETS, len(languages)), 0.5)
    for i in fitted:
        share[counted[i][0], target[i]] += counted[i][1]
    share /= share.sum(0)
    usual = np.log(share) - (share * np.log(share)).sum(0)
    weights = embeddings @ output
    model = LanguageModel(languages, np.hstack([weights, usual.astype(np.float32)]), bias)
    kept = [i for i in range(0, len(texts), 5) if len(counted[i][0])]
    if not kept:
        return model
    logits = np.array([counted[i][1] / counted[i][1].sum() @ weights[counted[i][0]] + bias for i in kept])
    losses = {}
    for t in np.geomspace(0.1, 10, 41):
        losses[t] = -np.log(_softmax(logits / t)[np.arange(len(kept)), target[kept]] + 1e-12).mean()
    model.temperature = float(min(losses, key=losses.get))
    chances = _softmax(logits / model.temperature)
    right = chances.argmax(1) == target[kept]
    if right.any():
        # A thousandth of the right predictions may be rejected; half the border leaves room for unseen texts.
        model.least_confidence = max(1 / len(languages), float(np.quantile(chances.max(1)[right], 0.001)) / 2)
        known = [counted[i][1] @ usual[counted[i][0], target[i]] / (counted[i][1].sum() + DOUBT) for i in np.array(kept)[right]]
        # The same share may be rejected as unusual; with few texts kept out, their spread leaves room for others.
        model.least_usual = float(min(np.quantile(known, 0.001), np.mean(known) - 5 * np.std(known)))
    return model


def fit(docs: DataFrame, train_on: Column, per_language: int = 1500, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Train on at most ``per_language`` texts of each language, drawn by a hash of key and text.

    Only rows for which ``train_on`` holds and whose text and language are known count; a key may be null or repeat, and
    rows that agree in key and text count once. The sample is the one thing that goes to the driver. Without any such row
    the model knows no language, and every text is ``und``.
    """
    draw = F.xxhash64(F.col(key), F.col(text), F.lit("sample"))
    known = docs.where(train_on & F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    # the lowest draws in every part of a language first, so that no task sorts a whole language
    lowest = known.select("lang", "draw").distinct().withColumn("part", F.pmod("draw", F.lit(PARTS)))
    for group in (("lang", "part"), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        lowest = lowest.withColumn("place", place).where(F.col("place") <= per_language)
    border = F.broadcast(lowest.groupBy("lang").agg(F.max("draw").alias("last")))
    sample = known.join(border, "lang").where(F.col("draw") <= F.col("last")).dropDuplicates(["lang", "draw"])
    rows = sorted((r.draw, r.text, r.lang) for r in sample.select("draw", "text", "lang").toLocalIterator())
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    return train([r[1] for r in rows], [r[2] for r in rows])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct for each text: ``lang`` (or ``und``), its probability ``score``, and whether it is ``accepted``.

    Null texts and texts without letters are ``und`` with score 0 and rejected.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def apply(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for value in texts:
            if not value or not model.languages or not any(map(str.isalpha, value)):
                rows.append((UNKNOWN, 0.0, False))
                continue
            best, chance, accepted = model.judge(subwords(value))
            rows.append((model.languages[best], chance, accepted))
        return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return apply(F.col(text))


def language_predictions(docs: DataFrame, train_on: Column) -> DataFrame:
    """Each document's language, learned from the documents for which ``train_on`` holds."""
    model = fit(docs, train_on)
    scored = docs.select("doc_id", (~train_on).alias("held_out"), predict(docs, model).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted"))
