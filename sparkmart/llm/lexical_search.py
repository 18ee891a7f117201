"""Ranked lexical search: the best documents for each text of a query set.

A document is a vector of integer term impacts, a query one of term weights;
the score is their inner product. Each worker orders the vectors of a batch by
length and cuts them into buckets. By the Cauchy-Schwarz inequality no vector of
a bucket can score more than the length of the query times that of the longest
vector, so a query skips the buckets that cannot reach its current top list.
Inside a bucket, the query's heaviest coordinates are looked up first; a vector
survives if these and the most that the other coordinates can add reach the
list. Survivors are scored exactly in integers.

Queries are processed in blocks of bounded size. Of the documents, only the terms
that a block asks for are kept. Workers send on their top lists alone.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only
A-Z are lower-cased. NULL texts have no terms and are never found. Equal scores
are ordered by id, NULL ids last. Repeated rows count each on its own, among
the documents and among the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sparkmart.llm import bytetext
from sparkmart.llm.tables import stored

BUCKET = 1024
BLOCK_CHARACTERS = 1_000_000

TERM_CLASSES = np.where((bytetext.CLASSES == bytetext.LETTER) | (bytetext.CLASSES == bytetext.DIGIT), bytetext.LETTER, bytetext.SPACE).astype(np.uint8)
TERM_VALUES = np.where(TERM_CLASSES == bytetext.SPACE, np.uint64(0), bytetext.FOLDED)


def terms_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the terms of a text column and the row of each, piece by piece."""
    for first, data, offsets in bytetext.pieces(column, TERM_CLASSES):
        starts, bounds = bytetext.runs(data, offsets, TERM_CLASSES)
        yield bytetext.run_hashes(data, starts, TERM_VALUES), first + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


class QueryBlock:
    """Some queries: ids, and of each the numbers of its terms in the block's vocabulary with their repeats."""

    def __init__(self, rows: list):
        texts = pa.array([r[1] for r in rows], pa.large_string())
        found = list(terms_of(texts))
        hashes, query = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
        self.ids = [r[0] for r in rows]
        self.vocabulary, terms = np.unique(hashes.astype(np.uint64), return_inverse=True)
        self.terms = [np.unique(terms[query == q], return_counts=True) for q in range(len(rows))]


def query_blocks(queries: DataFrame, text: str, key: str) -> Iterator[QueryBlock]:
    """All queries, in blocks of about a million characters."""
    rows, size = [], 0
    for row in queries.select(key, text).toLocalIterator():
        rows.append(row)
        size += len(row[1] or "")
        if size > BLOCK_CHARACTERS:
            yield QueryBlock(rows)
            rows, size = [], 0
    if rows:
        yield QueryBlock(rows)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Of each text: the number of all its terms, and those of the vocabulary with their counts."""
    total, keys, counts = np.zeros(len(texts), np.int64), [], []
    for hashes, rows in terms_of(texts):
        total += np.bincount(rows, minlength=len(texts))
        if len(vocabulary):
            places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            asked = vocabulary[places] == hashes
            key, count = np.unique(rows[asked] * len(vocabulary) + places[asked], return_counts=True)
            keys.append(key)
            counts.append(count)
    keys, where = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_inverse=True)
    counts = np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64) if len(keys) else np.zeros(0, np.int64)
    bounds = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
    return total, pa.ListArray.from_arrays(bounds, pa.array(keys % max(1, len(vocabulary)), pa.int32())), pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))


def term_vectors(docs: DataFrame, vocabulary: np.ndarray, text: str, key: str) -> DataFrame:
    """``doc_id``, ``n`` (all terms), ``terms`` and ``counts`` (those of the vocabulary) of every document with a term."""
    kind = docs.schema[key].dataType
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, terms, counts = count_terms(b.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(total), terms, counts], ["doc_id", "n", "terms", "counts"]).filter(pa.array(total > 0))

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        work, f"doc_id {kind.simpleString()}, n long, terms array<int>, counts array<int>")


class TopLists:
    """Best documents of each query that one worker has seen."""

    def __init__(self, queries: int, k: int):
        self.k, self.lists = k, [[] for _ in range(queries)]

    def least(self, query: int) -> int:
        """Score that a document must reach to enter."""
        best = self.lists[query]
        return best[-1][0] if len(best) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        best = self.lists[query] + list(zip(scores.tolist(), ids))
        self.lists[query] = sorted(best, key=lambda x: (-x[0], x[1] is None, x[1]))[:self.k]


def search_batch(batch: pa.RecordBatch, block: QueryBlock, weights: np.ndarray, documents: int, length: int, top: TopLists) -> None:
    """Enter the best documents of a batch of term vectors into the top lists."""
    names, n = batch.column(0), batch.column(1).to_numpy()
    sizes = np.diff(batch.column(2).offsets.to_numpy())
    terms, counts = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
    norm = 75 + 25 * n * documents // length
    impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, sizes))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    # The square root of a term's weight goes to either side, so that lengths reflect what counts in a score.
    root = np.sqrt(weights)
    lengths = np.sqrt(bytetext.sums_between((root[terms] * impacts) ** 2, bounds))
    by_id = np.empty(len(names), np.int64)
    by_id[pc.array_sort_indices(names, null_placement="at_end").to_numpy()] = np.arange(len(names))
    longest_first = np.argsort(-lengths, kind="stable")
    longest_first = longest_first[:np.searchsorted(-lengths[longest_first], 0)]
    asked = np.zeros(len(weights), np.int64)

    plans = []
    for own, repeats in block.terms:
        heaviest = np.argsort(-repeats * root[own], kind="stable")
        own, repeats = own[heaviest], repeats[heaviest]
        rest = np.sqrt(np.append(np.cumsum(((repeats * root[own]) ** 2)[::-1])[::-1], 0))
        plans.append((own, repeats * weights[own], rest * (1 + 1e-9)))

    for first in range(0, len(longest_first), BUCKET):
        rows = longest_first[first:first + BUCKET]
        entries = bytetext.places_between(bounds[rows], bounds[rows + 1])
        order = np.argsort(terms[entries], kind="stable")
        row_of = np.repeat(np.arange(len(rows)), sizes[rows])[order]
        entries = entries[order]
        postings = np.searchsorted(terms[entries], np.arange(len(weights) + 1))
        for query, (own, weight, rest) in enumerate(plans):
            least = top.least(query)
            # Coordinates are looked up until the others alone cannot reach the list; none if the whole query cannot.
            focus = int(np.argmax(rest * lengths[rows[0]] < least))
            if not focus:
                continue
            looked_up = own[:focus]
            at = bytetext.places_between(postings[looked_up], postings[looked_up + 1])
            share = np.repeat(weight[:focus], postings[looked_up + 1] - postings[looked_up]) * impacts[entries[at]]
            partial = np.bincount(row_of[at], share, len(rows))
            survivors = rows[(partial > 0) & (partial * (1 + 1e-9) + rest[focus] * lengths[rows] >= least)]
            if not len(survivors):
                continue
            asked[own] = weight
            places = bytetext.places_between(bounds[survivors], bounds[survivors + 1])
            scores = np.add.reduceat(asked[terms[places]] * impacts[places], np.cumsum(sizes[survivors]) - sizes[survivors])
            asked[own] = 0
            enough = scores >= least
            scores, survivors = scores[enough], survivors[enough]
            best = np.lexsort((by_id[survivors], -scores))[:top.k]
            if len(best):
                top.add(query, scores[best], names.take(pa.array(survivors[best])).to_pylist())


def best_within(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, block: QueryBlock, item_type: DataType, k: int, text: str, key: str) -> DataFrame:
    """Top lists of one block of queries."""
    vectors = stored(term_vectors(docs, block.vocabulary, text, key), "term-vectors")
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(block.vocabulary))
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((block, weights))
    kind = docs.schema[key].dataType
    types = [pa.int32(), to_arrow_type(item_type), to_arrow_type(kind), pa.int64()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        top = TopLists(len(block.ids), k)
        for b in batches:
            search_batch(b, block, weights, documents, length, top)
        rows = [(q, block.ids[q], name, score) for q, best in enumerate(top.lists) for score, name in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["query", "item_id", "doc_id", "score"])

    found = vectors.mapInArrow(work, f"query int, item_id {item_type.simpleString()}, doc_id {kind.simpleString()}, score long")
    # Lists of many workers meet in two steps, so that no task gets all lists of a query.
    nearby = best_within(found.withColumn("group", F.spark_partition_id() % 64), k, "query", "group").drop("rank")
    return best_within(nearby, k, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id", query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The ``k`` best documents with a positive score for each query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``."""
    item_type = queries.schema[query_key].dataType
    found = [search_block(docs, block, item_type, k, text, key) for block in query_blocks(queries, query_text, query_key)]
    if not found:
        return search_block(docs, QueryBlock([]), item_type, k, text, key)
    return reduce(DataFrame.unionByName, found)
