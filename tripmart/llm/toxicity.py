"""Toxicity scores from a character n-gram linear classifier.

Every n-gram of 4 to 6 characters that a text contains is a feature. Its value is
the naive Bayes log-count ratio: the log of how much more often toxic training
texts contain it than clean ones. A logistic regression on these scaled features
gives the score. Only n-grams that are surely more frequent in toxic texts take
part: a text is toxic for what it contains, never for what it lacks, and a long
harmless text does not gather weight from thousands of weak features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import id_and_text
from tripmart.llm.sampling import labelled_sample

ORDERS = (4, 5, 6)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# N-grams are looked up only where a table of so many leading bits of their hash has a mark.
BITS = 20

# Training texts of each label, and how many standard errors a ratio must lie above zero.
PER_LABEL = 2000
CERTAIN = 3.0


def grams(texts: Sequence[str], marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and 64-bit hashes of all n-grams, or of those whose leading bits are marked."""
    joined = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-32-le", "replace"), dtype="<u4")
    code = joined.astype(np.uint64) + np.uint64(1)
    # Where each text starts, and where one after the last would; an n-gram may hold the line break on either side.
    begin = np.cumsum([1, *(len(t.lower()) + 1 for t in texts)])
    hashed, found = code, []
    for order in range(2, max(ORDERS) + 1):
        hashed = hashed[:-1] * MULTIPLIER
        hashed ^= code[order - 1 :]
        if order in ORDERS:
            at = np.arange(len(hashed)) if marks is None else np.flatnonzero(marks[hashed >> np.uint64(64 - BITS)])
            text = np.searchsorted(begin, at + 1, side="right") - 1
            inside = at + order <= begin[np.minimum(text + 1, len(texts))]
            found.append((text[inside], hashed[at[inside]]))
    text, hashed = map(np.concatenate, zip(*found))
    return text, hashed


def marked(features: np.ndarray) -> np.ndarray:
    """The table of leading bits that the given hashes have."""
    marks = np.zeros(1 << BITS, dtype=bool)
    marks[features >> np.uint64(64 - BITS)] = True
    return marks


def contained(texts: Sequence[str], features: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text and the place in ``features``, sorted hashes, of an n-gram that it contains."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, hashed = grams(texts, marks)
    place = np.minimum(np.searchsorted(features, hashed), len(features) - 1)
    same = features[place] == hashed
    pairs = np.unique(text[same] * len(features) + place[same])
    return pairs // len(features), pairs % len(features)


@dataclass
class ToxicityModel:
    """Sorted hashes of the n-grams that count, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        marks = marked(self.features)

        def score(texts: Sequence[str]) -> np.ndarray:
            text, feature = contained(texts, self.features, marks)
            margin = self.bias + np.bincount(text, self.weights[feature], len(texts))
            return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

        return score


def telling_grams(sample: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and log-count ratios of the n-grams surely more frequent in the toxic texts of ``text, toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                own = [np.unique(grams([text])[1]) for text in part.column("text").to_pylist()]
                label = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), [len(o) for o in own])
                found, place = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.bincount(place, label, len(found)).astype(np.int64)
                good = np.bincount(place, minlength=len(found)) - bad
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(bad), pa.array(good)], names=["gram", "bad", "clean"])

    ratio = F.log(F.col("bad") / F.lit(toxic + 2.0)) - F.log(F.col("clean") / F.lit(clean + 2.0))
    counted = sample.mapInArrow(count, "gram long, bad long, clean long").groupBy("gram")
    kept = (
        counted.agg((F.sum("bad") + 1.0).alias("bad"), (F.sum("clean") + 1.0).alias("clean"))
        .select("gram", ratio.alias("ratio"), F.sqrt(1 / F.col("bad") + 1 / F.col("clean")).alias("error"))
        .where(F.col("ratio") > CERTAIN * F.col("error"))
        .toArrow()  # bounded by the size of the sample
    )
    features = kept.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], kept.column("ratio").to_numpy()[order]


def fit(texts: Sequence[str], toxic: np.ndarray, features: np.ndarray, scale: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Fits the weights of the given n-grams; without any, every score is the share of toxic texts."""
    if not len(features):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(features, np.zeros(0, np.float32), float(np.log(share / (1 - share))))

    marks = marked(features)
    found = [contained(texts[at : at + 100], features, marks) for at in range(0, len(texts), 100)]
    row = np.concatenate([text + 100 * k for k, (text, _) in enumerate(found)])
    column = np.concatenate([feature for _, feature in found])
    # Both labels weigh the same, whatever their share of the sample.
    weigh = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    w, bias = np.full(len(features), 0.1), -1.0
    slope = np.zeros(len(features) + 1)
    speed = np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, (w * scale)[column], len(toxic))
        error = weigh * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        gradient = np.append(np.bincount(column, error[row], len(features)) * scale + penalty * w, error.sum())
        slope = 0.9 * slope + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        change = 0.03 * (slope / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
        w -= change[:-1]
        bias -= change[-1]
    return ToxicityModel(features, (w * scale).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Fits on a sample of ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label``: 1 for toxic)."""
    sample = labelled_sample(docs, labels, per_label)
    texts, toxic = sample.column("text").to_pylist(), np.array(sample.column("label").to_pylist(), dtype=int) == 1
    features, ratio = np.zeros(0, np.uint64), np.zeros(0)
    if toxic.any() and not toxic.all():
        drawn = docs.sparkSession.createDataFrame(pa.table({"text": texts, "toxic": pa.array(toxic)}))
        features, ratio = telling_grams(drawn, int(toxic.sum()), int((~toxic).sum()))
    return fit(texts, toxic, features, ratio)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, from its whole text; a null text is scored as an empty one."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = scorer(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type}, score double")
