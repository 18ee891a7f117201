"""Quality rules: label every line as content or boilerplate and keep documents that are mostly content.

A linear-chain conditional random field scores each line by its looks (length,
case, symbols, repeats) and each pair of neighbouring labels; Viterbi decoding
picks the best labelling of the whole document. The field is trained on
documents of known quality: lines of good documents are content; lines of bad
ones are boilerplate unless they look like the lines of good ones.

Counts cover the whole text. NULL and empty texts have no words and fail. Blank
lines have no label. Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from sparkmart.llm import bytetext
from sparkmart.llm.tables import bounded_sample

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT = 0.5
CHUNK = 32
FEATURES = ("bias", "few words", "many words", "word length", "symbols", "other punctuation", "capitals", "digits", "repeated line", "repeated words", "stutter")
CONTENT, BOILERPLATE = 0, 1

SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
PUNCTUATION = (bytetext.CLASSES == bytetext.SYMBOL) & ~SYMBOLS
CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
# Every byte but the line end counts in a line's hash.
IN_LINE = np.arange(1, 257, dtype=np.uint64)
IN_LINE[ord("\n")] = 0


@dataclass
class LineModel:
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label x next label


@dataclass
class Lines:
    """Lines with a word: their features, words, and each document's bounds; and counts per document."""
    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    counts: dict[str, np.ndarray]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    anywhere, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return anywhere, before


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    docs = len(offsets) - 1
    starts, bounds = bytetext.runs(data, offsets, bytetext.WORD_CLASSES)
    words = bytetext.run_hashes(data, starts, bytetext.EXACT)
    doc_of_word = np.repeat(np.arange(docs), np.diff(bounds)).astype(np.uint64)
    # Words inside five-word windows that the document holds twice or more.
    windows, whole = bytetext.ngrams(words, bounds, WINDOW)
    at = np.flatnonzero(whole)
    twice = at[repeated(bytetext.mixed(windows[at] + doc_of_word[at] * np.uint64(0x9E3779B97F4A7C15)))[0]]
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + WINDOW, -1)
    covered = np.cumsum(step)[:-1] > 0

    line_starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == ord("\n")) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_bounds = np.searchsorted(starts, np.append(line_starts, len(data)))
    has_word = np.diff(line_bounds) > 0
    hashes = bytetext.run_hashes(data, line_starts, IN_LINE)
    doc_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    line_again = np.zeros(len(line_starts), bool)
    chosen = np.flatnonzero(has_word)
    line_again[chosen] = repeated(bytetext.mixed(hashes[chosen] + doc_of_line[chosen].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[1]

    in_word = (bytetext.CLASSES[data] != bytetext.SPACE) & ((data & 0xC0) != 0x80)
    symbols = SYMBOLS[data]
    per_doc = lambda values, edges: bytetext.sums_between(values.astype(np.int64), edges)
    doc_lines = np.searchsorted(line_starts, offsets)
    counts = {"n_words": np.diff(bounds), "word_chars": per_doc(in_word, offsets), "n_symbols": per_doc(symbols, offsets),
              "n_dup_lines": per_doc(line_again, doc_lines), "n_repeat_words": per_doc(covered, bounds)}

    edges = np.append(line_starts, len(data))
    count = np.diff(line_bounds)
    chars = np.maximum(per_doc(in_word, edges), 1)
    stutter = np.zeros(len(words), bool)
    stutter[1:] = words[1:] == words[:-1]
    share = lambda mask: per_doc(mask[data], edges) / chars
    columns = [np.ones(len(count)), count < 3, np.log1p(count) / 5, np.minimum(chars / np.maximum(count, 1), 30) / 10, 4 * share(SYMBOLS), 4 * share(PUNCTUATION),
               2 * share(CAPITALS), 4 * share(bytetext.CLASSES == bytetext.DIGIT), line_again, per_doc(covered, line_bounds) / np.maximum(count, 1), per_doc(stutter, line_bounds) / np.maximum(count, 1)]
    kept = np.concatenate([[0], np.cumsum(has_word)])
    return Lines(np.stack(columns, axis=1)[has_word].astype(np.float32), count[has_word], kept[doc_lines], counts)


def viterbi(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best label of every line, all documents side by side."""
    lengths = np.diff(bounds)
    best, came = scores.astype(np.float64), np.zeros(scores.shape, np.int8)
    order = np.argsort(-lengths, kind="stable")
    longest_first, first = lengths[order], bounds[:-1][order]
    for t in range(1, int(lengths.max(initial=0))):
        at = first[:np.searchsorted(-longest_first, -t, "left")] + t
        through = best[at - 1][:, :, None] + moves[None]
        came[at] = through.argmax(axis=1)
        best[at] += through.max(axis=1)
    labels = np.zeros(len(scores), np.int8)
    ends = bounds[1:][lengths > 0] - 1
    labels[ends] = best[ends].argmax(axis=1)
    for t in range(int(lengths.max(initial=0)) - 1, 0, -1):
        at = first[:np.searchsorted(-longest_first, -t, "left")] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


def fit_lines(features: np.ndarray, labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression of single lines: chance of boilerplate, with both labels weighing the same."""
    w = np.zeros(features.shape[1])
    weight = np.where(labels == BOILERPLATE, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        w -= 1.0 * (features.T @ ((chance - labels) * weight) / len(labels) + 1e-4 * w)
    return 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))


def fit_field(features: np.ndarray, labels: np.ndarray, real: np.ndarray, steps: int = 100, rate: float = 0.15) -> LineModel:
    """Maximum likelihood of the labelled sequences (sequences x lines, padded where not ``real``), by Adam steps."""
    count, length, size = features.shape
    weights, moves = np.zeros((size, 2)), np.zeros((2, 2))
    hot = np.eye(2)[labels] * real[..., None]
    seen_moves = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
    mean, square = [0, 0], [0, 0]
    for step in range(1, steps + 1):
        scores = features @ weights
        ahead, back = np.zeros((count, length, 2)), np.zeros((count, length, 2))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.where(real[:, t, None], scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1), ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]) * real[:, 1:, None, None]
        slopes = [np.einsum("ntf,ntk->fk", features, chance - hot) / real.sum() + 1e-4 * weights, (pair.sum(axis=(0, 1)) - seen_moves) / real.sum() + 1e-3 * moves]
        for k, (w, slope) in enumerate(zip((weights, moves), slopes)):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope * slope
            w -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights, moves)


@arrow_udf(BinaryType())
def line_features(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in bytetext.blocks(texts):
        lines = read_lines(data, offsets)
        out += [lines.features[a:b].tobytes() for a, b in zip(lines.bounds[:-1], lines.bounds[1:])]
    return pa.array(out, pa.binary())


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_rows: int = 1500) -> LineModel:
    """Fit on at most ``max_rows`` documents with a quality label (1 good, 0 bad), chosen by hashed ``key``.

    Long documents are learned in stretches of ``CHUNK`` lines. Without documents of both
    labels, every line is content.
    """
    keys = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("sampled_label")), key, max_rows)
    sample = docs.select(key, text).join(F.broadcast(keys), key).select(line_features(text), "sampled_label")
    rows = [(np.frombuffer(f, np.float32).reshape(-1, len(FEATURES)), good) for f, good in sample.toLocalIterator() if f]
    if len({bool(good) for _, good in rows}) < 2:
        return LineModel(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))
    lines = np.concatenate([f for f, _ in rows]).astype(np.float64)
    bad = np.concatenate([np.full(len(f), 0 if good else 1) for f, good in rows])
    marks = np.where((bad == 1) & (fit_lines(lines, bad) > 0.5), BOILERPLATE, CONTENT)
    chunks, at = [], 0
    for f, _ in rows:
        chunks += [(at + k, min(CHUNK, len(f) - k)) for k in range(0, len(f), CHUNK)]
        at += len(f)
    features, held, real = np.zeros((len(chunks), CHUNK, len(FEATURES))), np.zeros((len(chunks), CHUNK), int), np.zeros((len(chunks), CHUNK), bool)
    for n, (first, size) in enumerate(chunks):
        features[n, :size], held[n, :size], real[n, :size] = lines[first:first + size], marks[first:first + size], True
    return fit_field(features, held, real)


def judge_lines(text: Column | str, model: LineModel) -> Column:
    """Struct column with the counts of a text and ``content_share``, the share of its words in content lines."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @arrow_udf(", ".join(f"{n} long" for n in names) + ", content_share double")
    def judge(texts: pa.Array) -> pa.Array:
        parts, shares = {n: [np.zeros(0, np.int64)] for n in names}, [np.zeros(0)]
        for _, _, data, offsets in bytetext.blocks(texts):
            lines = read_lines(data, offsets)
            content = viterbi(lines.features @ model.weights, lines.bounds, model.moves) == CONTENT
            total = bytetext.sums_between(lines.words, lines.bounds)
            shares.append(bytetext.sums_between(lines.words * content, lines.bounds) / np.maximum(total, 1))
            for n in names:
                parts[n].append(lines.counts[n])
        return pa.StructArray.from_arrays([*[pa.array(np.concatenate(parts[n]), pa.int64()) for n in names], pa.array(np.concatenate(shares))], names=[*names, "content_share"])

    return judge(text)


def quality_verdicts(docs: DataFrame, model: LineModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` (too few words, or too many of them
    in repeated passages), ``kept`` and ``content_share``."""
    judged = docs.select(F.col(key).alias("doc_id"), judge_lines(text, model).alias("j")).select("doc_id", "j.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = [c for c in judged.columns if c not in ("doc_id", "content_share")]
    return judged.withColumn("base_failed", failed).select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT)).alias("kept"), "content_share")
