"""Document quality: logistic regression on hashed word n-grams.

Words are runs of letters, digits or symbols, lower-cased; single words and
pairs are hashed into a fixed number of weights. All pairs that end in a word
just used share one weight, so that stuttering texts look alike whatever they repeat. Follow-the-regularised-leader
updates train the weights, which leaves most of them at zero. A score is the
sparse dot product of a document's n-gram shares with the weights.

NULL and empty texts get the score of the bias alone. Ties and repeated rows
score alike; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from sparkmart.llm import bytetext
from sparkmart.llm.tables import bounded_sample

HASH_BITS = 18
# A feature's value is its share of the document's n-grams times this, which keeps
# steps of a useful size whatever the length of the text.
SHARE_SCALE = 20.0


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words and for word pairs: weight index of each, and each document's bounds in them."""
    starts, bounds = bytetext.runs(data, offsets, bytetext.CLASSES)
    words = bytetext.run_hashes(data, starts, bytetext.FOLDED)
    yield (words >> np.uint64(64 - HASH_BITS)).astype(np.int32), bounds
    pairs, whole = bytetext.ngrams(words, bounds, 2)
    again = words[1:] == words[:-1]
    again[1:] |= words[2:] == words[:-2]
    pairs[again & (bytetext.CLASSES[data[starts[1:]]] == bytetext.LETTER)] = 0
    kept = np.concatenate([[0], np.cumsum(whole)])
    yield (pairs[whole] >> np.uint64(64 - HASH_BITS)).astype(np.int32), kept[np.minimum(bounds, len(whole))]


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Chance of good quality, 0 to 1, for each text."""
    scores = np.empty(len(column))
    for first, end, data, offsets in bytetext.blocks(column):
        total, count = np.zeros(end - first), np.zeros(end - first)
        for index, bounds in hashed_ngrams(data, offsets):
            total += bytetext.sums_between(model.weights[index].astype(np.float64), bounds)
            count += np.diff(bounds)
        scores[first:end] = model.bias + SHARE_SCALE * total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


@arrow_udf(BinaryType())
def feature_shares(text: pa.Array) -> pa.Array:
    """A text's distinct weight indices (int32) followed by their shares (float32)."""
    out = []
    for _, _, data, offsets in bytetext.blocks(text):
        (words, a), (pairs, b) = hashed_ngrams(data, offsets)
        for d in range(len(offsets) - 1):
            index, count = np.unique(np.concatenate([words[a[d]:a[d + 1]], pairs[b[d]:b[d + 1]]]), return_counts=True)
            out.append(index.astype(np.int32).tobytes() + (count / max(count.sum(), 1)).astype(np.float32).tobytes())
    return pa.array(out, pa.binary())


def follow_regularised_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], passes: int = 4, rate: float = 0.3,
                              smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Train on (indices, values, label) examples with one FTRL-proximal step each per pass."""
    gradient, squares = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((smoothing + np.sqrt(n)) / rate + l2))

    bias = bias_squares = 0.0
    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            index, value, label = examples[k]
            z, n = gradient[index], squares[index]
            w = weights_of(z, n)
            miss = 1 / (1 + np.exp(-np.clip(bias + w @ value, -30, 30))) - label
            step = miss * value
            gradient[index] = z + step - (np.sqrt(n + step * step) - np.sqrt(n)) / rate * w
            squares[index] = n + step * step
            bias_squares += miss * miss
            bias -= rate * miss / (smoothing + np.sqrt(bias_squares))
    return QualityModel(weights_of(gradient, squares).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_rows: int = 6000) -> QualityModel:
    """Fit on the texts of at most ``max_rows`` rows of ``labels``, chosen by hashed ``key``.

    Rows without a label don't count. Without any row, every score is 0.5.
    """
    keys = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("sampled_label")), key, max_rows)
    sample = docs.select(key, text).join(F.broadcast(keys), key)
    examples = []
    for features, target in sample.select(feature_shares(text), "sampled_label").toLocalIterator():
        index = np.frombuffer(features, np.int32, len(features) // 8)
        value = np.frombuffer(features, np.float32, len(features) // 8, 4 * len(index)) * SHARE_SCALE
        examples.append((index, value, float(target)))
    return follow_regularised_leader(examples)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Column with the score of each text."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)
