"""Language identification with a small byte convolutional network.

A text's UTF-8 bytes are cut into fixed-length windows. Filters of several
widths slide over a window; the strongest answer of each filter feeds a
softmax over the languages. A document's probabilities are the mean over its
windows, weighted by their bytes. The first layer is a table per filter
position (256 byte values x filters), so a convolution is a few lookups.

A text that is NULL or has no letter gets ``und`` and score 0. Ties between
languages go to the first by name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkmart.llm import bytetext
from sparkmart.llm.tables import bounded_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[np.ndarray]  # per width: width x 256 x filters
    dense: np.ndarray
    bias: np.ndarray


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows of all documents, and each document's bounds in them."""
    counts = -(-np.diff(offsets) // WINDOW)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(int(bounds[-1]) * WINDOW, np.uint8)
    for d in range(len(counts)):
        out[bounds[d] * WINDOW:bounds[d] * WINDOW + offsets[d + 1] - offsets[d]] = data[offsets[d]:offsets[d + 1]]
    return out.reshape(-1, WINDOW), bounds


def pooled(windows: np.ndarray, tables: list[np.ndarray], places: bool = False):
    """Strongest answer of every filter in every window, and where, if asked."""
    flat, tops, at = windows.reshape(-1), [], []
    for table in tables:
        answers = np.take(table[0], flat, axis=0)
        for k in range(1, len(table)):
            answers[:-k] += np.take(table[k], flat[k:], axis=0)
        answers = answers.reshape(len(windows), WINDOW, -1)[:, :WINDOW - len(table) + 1]
        if places:
            at.append(answers.argmax(axis=1))
        tops.append(answers.max(axis=1))
    top = np.maximum(np.concatenate(tops, axis=1), 0)
    return (top, at) if places else top


def probabilities(top: np.ndarray, model: LanguageModel) -> np.ndarray:
    logits = top @ model.dense + model.bias
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6, batch: int = 128, rate: float = 0.01) -> LanguageModel:
    """Train on labelled windows with Adam steps on the cross-entropy."""
    rng = np.random.default_rng(11)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    model = LanguageModel(languages, tables, dense, np.zeros(len(languages), np.float32))
    weights = [*tables, dense, model.bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            top, at = pooled(windows[chosen], tables, places=True)
            miss = probabilities(top, model)
            miss[np.arange(len(chosen)), labels[chosen]] -= 1
            miss /= len(chosen)
            back = (miss @ dense.T) * (top > 0)
            slopes = []
            for k, (table, places) in enumerate(zip(tables, at)):
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    seen = windows[chosen][np.arange(len(chosen))[:, None], places + j]
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), back[:, k * FILTERS:(k + 1) * FILTERS])
                slopes.append(slope)
            slopes += [top.T @ miss, miss.sum(axis=0)]
            step += 1
            for w, slope, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
    return model


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = 3000, max_windows: int = 6) -> LanguageModel:
    """Fit on at most ``max_rows`` rows with a language, chosen by hashed ``key``.

    From each text, up to ``max_windows`` windows spread over its whole length are used.
    """
    keys = bounded_sample(labelled.where(F.col(lang).isNotNull()).select(key, F.col(lang).alias("sampled_lang")), key, max_rows)

    @arrow_udf("binary")
    def spread_windows(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in bytetext.blocks(texts):
            windows, bounds = windows_of(data, offsets)
            for d in range(len(offsets) - 1):
                own = windows[bounds[d]:bounds[d + 1]]
                out.append(own[np.unique(np.linspace(0, len(own) - 1, max_windows).astype(int))].tobytes() if len(own) else b"")
        return pa.array(out, pa.binary())

    sample = labelled.select(key, text).join(F.broadcast(keys), key).select(spread_windows(text), "sampled_lang")
    rows = [(np.frombuffer(w, np.uint8).reshape(-1, WINDOW), name) for w, name in sample.toLocalIterator() if w]
    languages = sorted({name for _, name in rows})
    if not rows:
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros(0))
    labels = np.concatenate([np.full(len(w), languages.index(name)) for w, name in rows])
    return fit(np.concatenate([w for w, _ in rows]), labels, languages)


def classify_texts(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its probability."""
    names, scores = [], np.zeros(len(column))
    for first, end, data, offsets in bytetext.blocks(column):
        windows, bounds = windows_of(data, offsets)
        if not len(windows) or not model.languages:
            names += [UNDETERMINED] * (end - first)
            continue
        filled = np.minimum(WINDOW, np.repeat(np.diff(offsets), np.diff(bounds)) - WINDOW * (np.arange(len(windows)) - np.repeat(bounds[:-1], np.diff(bounds))))
        weighted = probabilities(pooled(windows, model.tables), model) * filled[:, None]
        total = np.concatenate([np.zeros((1, weighted.shape[1])), np.cumsum(weighted, axis=0, dtype=np.float64)])
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(offsets), 1)[:, None]
        best = mean.argmax(axis=1)
        names += [model.languages[k] if size else UNDETERMINED for k, size in zip(best, np.diff(offsets))]
        scores[first:end] = np.clip(mean[np.arange(len(best)), best], 0, 1)
    return names, scores


def language(text: Column, model: LanguageModel) -> Column:
    """Struct column ``lang_pred``, ``score`` for each text."""
    @arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = classify_texts(texts, model)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    # Texts without a letter reach the network as NULL and cost nothing. Spark would run a deterministic
    # function twice, for a filter on its result and for the result itself.
    return classify.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))
