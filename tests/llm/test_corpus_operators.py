"""Corpus operators on small made-up rows: plain cases against brute force, and odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import os
import re
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from sparkmart.llm import (exact_dedup, key_filter, language_id, license_scan, line_quality, mixing, near_dedup, packing, personal_data,
                           quality_classifier, sharding)
from sparkmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the river runs past old houses while people walk home and talk about weather".split(),
    "de": "der fluß fließt durch alte straßen während leute nach hause gehen über brücken".split(),
}


def prose(seed, count, lang="en"):
    rng = np.random.default_rng(seed)
    made = ["".join(rng.choice(list("abdeghilmnorst"), 5)) for _ in range(count // 2)]
    return " ".join(rng.choice(WORDS[lang] + made, count))


def odd_rows():
    """NULLs in every column, empty and blank texts, a very long one, repeated rows and ids."""
    long_text = prose(1, 30_000)
    return [
        (1, "Same text here, twice.", "en", "a", 22), (1, "Same text here, twice.", "en", "a", 22), (2, "Same  text\there, twice.", "en", None, 23),
        (3, None, None, None, None), (4, "", "en", "b", 0), (5, " \n\t", "en", "b", 3), (6, long_text, "en", "b", len(long_text)),
        (None, "A text without an id.", "en", "c", 21), (None, None, None, None, None), (7, "12345 -- 678", "en", "c", 12),
        (8, "Ünïcödé tèxt \U0001f600 mit Zeichen", "de", "c", 30)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).withColumn("count", F.lit(5)).withColumn("row", F.lit("x")).withColumn("hash", F.lit(1))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_report(spark, odd, empty):
    rows = exact_dedup.duplicate_report(odd).collect()
    assert len(rows) == len(odd_rows())
    sizes = Counter(normal(r[1]) for r in odd_rows())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): t for t in sizes}
    for r in rows:
        text = by_hash[r.text_sha256]
        ids = [i for i, t, *_ in odd_rows() if normal(t) == text and i is not None]
        assert r.group_size == sizes[text]
        assert r.keep_id == min(ids, default=None)
        assert r.kept == (r.doc_id == r.keep_id)
    assert exact_dedup.duplicate_report(empty).count() == 0


def test_exact_deduplication_keeps_one_row_per_text(odd, empty):
    kept = exact_dedup.drop_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(r[1]) for r in odd_rows()})
    assert exact_dedup.drop_duplicates(empty).count() == 0


def jaccard(a, b):
    a, b = ({tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} for t in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_near_duplicates_against_all_pairs(spark):
    rng, texts = np.random.default_rng(2), {}
    for family in range(12):
        base = prose(100 + family, 200).split()
        for copy in range(5):
            words = list(base)
            for _ in range(copy * 2):
                words[rng.integers(len(words))] = "changed"
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found.keys() == texts.keys()
    for a in texts:
        for b in texts:
            if a < b and jaccard(texts[a], texts[b]) >= 0.8:
                assert found[a].class_id == found[b].class_id
            if a // 5 != b // 5:
                assert found[a].class_id != found[b].class_id
    sizes = Counter(r.class_id for r in found.values())
    assert all(r.class_size == sizes[r.class_id] for r in found.values())


def test_alignment_similarity():
    words = np.arange(1, 301, dtype=np.uint64)
    assert near_dedup.aligned_similarity(words, words) == 1
    inserted = np.concatenate([words[:150], np.array([999], np.uint64), words[150:]])
    assert near_dedup.aligned_similarity(words, inserted) == pytest.approx(292 / (296 + 297 - 292))
    assert near_dedup.aligned_similarity(words, words[::-1]) == 0
    assert near_dedup.aligned([1, 2, 3, 4, 5], [2, 9, 3, 5], 5) == 3


def test_near_duplicates_of_odd_rows(odd, empty):
    found = near_dedup.near_duplicate_classes(odd).collect()
    assert len(found) == len(odd_rows()) and all(r.kept and r.class_size == 1 for r in found if r.doc_id is None)
    assert {r.class_id for r in found if r.doc_id in (1, 2)} == {1}
    assert all(r.class_size == 1 for r in found if r.doc_id in (3, 4, 5))
    kept = near_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, 7, 8, None}
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_with_text_ids_and_a_shared_passage(spark):
    """Pairs of near copies among texts that all share a long passage."""
    passage, texts = prose(7, 150), {}
    for k in range(60):
        own = prose(300 + k, 60)
        texts[f"t{k}a"], texts[f"t{k}b"] = f"{passage} {own}", f"{passage} {own} end"
    found = {r.doc_id: r for r in near_dedup.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()}
    assert all(found[f"t{k}a"].class_id == found[f"t{k}b"].class_id for k in range(60)) and len({r.class_id for r in found.values()}) == 60


def one_bucket():
    """Ten pairs of near copies and a chain of texts in which only neighbours are near, each with its place."""
    texts = [f"{prose(500 + k, 80)}{end}" for k in range(10) for end in ("", " end")]
    words = prose(600, 300).split()
    return list(enumerate([*texts, *(" ".join(words[20 * k:20 * k + 200]) for k in range(5))]))


def test_every_link_of_a_bucket_is_found(spark):
    """More classes in one bucket than leaders, and classes that hold together without a common leader."""
    rows = one_bucket()
    docs = spark.createDataFrame(rows, "id long, text string")
    links = near_dedup.linked_texts(docs.select("id", F.array(F.lit(1).cast("long")).alias("sketches")), lambda ids: docs.join(ids, "id"))
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{k: k // 2 * 2 for k in range(20)}, **{k: 20 for k in range(20, 25)}}


def test_pipeline_keeps_one_text_of_each_class_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "text_sketches", lambda text: F.array(F.lit(1).cast("long")))
    docs = spark.createDataFrame(one_bucket(), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 21, 2))


def test_pairs_across_classes_against_all_pairs(spark):
    """Texts at all distances, some of one class already: no similar pair of two classes is left out."""
    rng, base, rows = np.random.default_rng(8), prose(700, 120).split(), []
    for k in range(60):
        words = list(base)
        for at in rng.integers(0, len(words), k % 6):
            words[at] = f"changed{rng.integers(3)}"
        rows.append((k, k if k % 3 else 0, " ".join(words[:len(words) - k % 9])))
    found = {(r.a, r.b) for r in near_dedup.pairs_across_classes(spark.createDataFrame(rows, "id long, component long, text string")).collect()}
    near = {(a, b) for a, c, x in rows for b, d, y in rows if a < b and c != d and jaccard(x, y) >= 0.8}
    assert near and near <= found and all(rows[a][1] != rows[b][1] for a, b in found)


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (200, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200}


@pytest.mark.parametrize("copies", [1, 40])
def test_packing_round_trip(spark, odd, tokenizer_file, copies):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    extra = ["Don't STOP the 1st £5 tést's, étude H̱!", "a<|endoftext|>b", "x" * 5000, "«Ça» va… ½ 12.5% ok"]
    rows = [(100 + i, t) for i, t in enumerate(extra * copies)] + [(r[0], r[1]) for r in odd_rows()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, tokenizer_file).collect()
    texts = {i: t or "" for i, t in rows if i is not None and i != 1}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= packing.CAPACITY


def test_known_fragments_take_little_memory(tokenizer_file):
    """Workers remember hundreds of thousands of fragments, and stay alive with that memory."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    words = ["".join(w) for w in itertools.product(["ba", "de", "fi", "go", "ku"], repeat=6)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    whole = np.array([0, len(data)])
    tokenizer.encode(np.full(len(data), ord("a"), np.uint8), whole)
    tracemalloc.start()
    try:
        ids, _ = tokenizer.encode(data, whole)
        expected = tokenizer.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        assert ids.tolist() == expected
        del ids, expected
        assert tracemalloc.get_traced_memory()[0] < 64 * len(words)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("special", [True, False])
def test_fragments_are_encoded_as_if_alone(tokenizer_file, special):
    """Together with others or, without a special token to stand between them, one by one."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    if not special:
        tokenizer.separator = None
    fragments = ["don't", "0", "\u0301x", "É0", "...", "\u00a0", "stop"]
    ids, lengths = tokenizer.encode_fragments(fragments)
    alone = [tokenizer.tokenizer.encode(x, add_special_tokens=False).ids for x in fragments]
    assert ids.tolist() == [i for x in alone for i in x] and lengths.tolist() == [len(x) for x in alone]


def test_harmonic_classes_fill_their_bins():
    for tokens in range(1, 5000, 7):
        pieces = packing.cut_lengths(tokens)
        assert sum(length for length, _ in pieces) == tokens
        assert all(0 < length * k <= packing.CAPACITY for length, k in pieces)


def test_minimum_cost_flow_moves_only_the_surplus():
    rng = np.random.default_rng(0)
    for _ in range(20):
        supply = [int(x) for x in rng.integers(0, 1000, 6)]
        total = sum(supply)
        capacity = [total * (j + 1) // 5 - total * j // 5 for j in range(5)]
        flow = sharding.minimum_cost_flow(supply, capacity, sharding.transfer_costs(6, 5))
        assert flow.sum(axis=1).tolist() == supply and (flow.sum(axis=0) <= capacity).all() and (flow >= 0).all()
        moved = flow.sum() - np.trace(flow[:5, :5])
        assert moved == sum(max(0, s - c) for s, c in zip(supply, capacity + [0]))


def test_resharding(spark, odd, empty):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    placed = sharding.reshard(docs, F.when(F.col("doc_id") < 1500, 0).otherwise(F.col("doc_id") % 7), 10, 10).collect()
    loads = Counter()
    for r in placed:
        loads[r.shard] += r["size"]
    assert len(placed) == 3000 and max(loads.values()) - min(loads.values()) < 116
    for shard in loads:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert sharding.reshard(odd, F.lit(0), 4, 4).count() == len(odd_rows())
    assert sharding.reshard(empty, F.lit(0), 4, 4).count() == 0


def test_only_affected_shards_are_rewritten(spark, tmp_path):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") < 100, 0).when(F.col("id") < 300, 1).otherwise(2).alias("shard"))
    path, new = str(tmp_path / "shards"), str(tmp_path / "new")
    docs.write.partitionBy("shard").parquet(path)
    untouched = sorted(os.listdir(f"{path}/shard=2"))
    rows = docs.withColumnRenamed("shard", "old_shard").withColumn("shard", F.when(F.col("doc_id").between(100, 149), 0).otherwise(F.col("old_shard")))
    assert sharding.rewrite_affected(rows, new) == [0, 1]
    assert sorted(os.listdir(f"{path}/shard=2")) == untouched and not os.path.exists(f"{new}/shard=2")
    counts = {r.shard: r["count"] for r in spark.read.parquet(new).groupBy("shard").count().collect()}
    assert counts | {2: spark.read.parquet(f"{path}/shard=2").count()} == {0: 150, 1: 150, 2: 100}


def test_resharding_with_clashing_column_names(spark, odd):
    docs = odd.select("*", *[F.lit(7).alias(c) for c in ("file", "place", "shard", "old_shard", "block", "size", "slot")])
    placed = sharding.reshard(docs, F.lit(0), 4, 4).collect()
    assert len(placed) == len(odd_rows()) and {r.old_shard for r in placed} == {0}


def test_resharding_writes_every_row_once(spark, tmp_path):
    """Half of the shards are emptied; ids are missing or repeated."""
    rows = [(None if i % 10 == 0 else i // 2, f"text {i}", i % 8) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    path = str(tmp_path / "shards")
    placed = sharding.reshard(docs, F.col("shard"), 4, 8, path=path).collect()
    written = spark.read.parquet(path).collect()
    assert sorted((r.text, r.doc_id, r.old_shard) for r in written) == sorted((t, i, s) for i, t, s in rows)
    assert {r.shard for r in written} == {0, 1, 2, 3}
    shard_of = {zlib.crc32(r.text.encode()): r.shard for r in written}
    assert len(placed) == 800 and all(shard_of[r.text_crc32] == r.shard for r in placed)
    # With one shard before and after, nothing moves and nothing is written.
    still = sharding.reshard(docs, F.lit(0), 1, 1, path=str(tmp_path / "none")).collect()
    assert sorted(r.slot for r in still) == list(range(800)) and spark.read.schema(docs.schema).parquet(str(tmp_path / "none")).count() == 0


def test_mixture_meets_its_targets(spark, odd, empty):
    rows = [(i, prose(i, 5 + i % 20), ["b", "a", None][i % 3] if i % 2 else "big") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(docs).collect()
    names = dict((i, s) for i, _, s in rows)
    total = sum(r["size"] for r in found)
    weights = {"a": 5, "b": 2, "big": 1, None: 5}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        source = names[r.doc_id]
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    # Deal out by weight; sources over twice their size are capped and the rest is dealt again.
    capped = {}
    while True:
        rate = (1.5 * total - sum(capped.values())) / sum(weights[s] for s in sizes if s not in capped)
        over = {s: 2 * sizes[s] for s in sizes if s not in capped and rate * weights[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in sizes:
        assert targets[s] == pytest.approx(capped.get(s, rate * weights[s]))
        assert abs(taken[s] - targets[s]) <= 25
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in mixing.mixture(docs.repartition(5)).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixture(odd).count() == len(odd_rows()) and mixing.mix(odd).columns == odd.columns
    assert mixing.mixture(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_language_identification(spark, odd, empty):
    rows = [(i, prose(i, 60, lang), lang) for i in range(300) for lang in ("en", "de")]
    docs = spark.createDataFrame([(k, t, l) for k, (_, t, l) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 400"))
    found = docs.where("doc_id >= 400").select("lang", language_id.language(F.col("text"), model).alias("f")).select("lang", "f.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    got = {r.doc_id: r.f for r in odd.select("doc_id", language_id.language(F.col("text"), model).alias("f")).where("doc_id is not null").collect()}
    assert {i for i, f in got.items() if f.lang_pred == "und"} == {3, 4, 5, 7}
    assert all(0 <= f.score <= 1 for f in got.values())
    untaught = language_id.train(empty)
    assert odd.select(language_id.language(F.col("text"), untaught).alias("f")).where("f.lang_pred <> 'und'").count() == 0


def labelled_docs(spark):
    good = [(i, "\n".join(prose(i * 9 + k, 20) + "." for k in range(5)), 1) for i in range(150)]
    bad = [(200 + i, "\n".join("&&& ".join(prose(i * 7 + k, 12).upper().split()) + "$$$" for k in range(5)), 0) for i in range(150)]
    return spark.createDataFrame(good + bad, "doc_id long, text string, quality int")


def test_quality_classifier(spark, odd, empty):
    docs = labelled_docs(spark)
    model = quality_classifier.train(docs, docs.where("doc_id % 3 <> 1"))
    held = docs.where("doc_id % 3 = 1").select("quality", quality_classifier.quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in odd.select(quality_classifier.quality_score("text", model).alias("score")).collect())
    untaught = quality_classifier.train(empty, empty.withColumn("quality", F.lit(1)))
    assert {r.s for r in odd.select(quality_classifier.quality_score("text", untaught).alias("s")).collect()} == {0.5}


def counted(text):
    words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_line_counts_and_verdicts(spark, odd, empty):
    docs = labelled_docs(spark)
    model = line_quality.train(docs, docs)
    judged = {r.doc_id: r for r in line_quality.quality_verdicts(docs, model).collect()}
    assert np.mean([judged[r.doc_id].kept == bool(r.quality) for r in docs.collect()]) > 0.95
    texts = ["a b c d e\na b c d e\n\n x\n x \n|é#|", "one\r\none\n", "w " * 30, *[r[1] for r in odd_rows()]]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in line_quality.quality_verdicts(made, model).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept)
    assert line_quality.quality_verdicts(empty, line_quality.train(empty, empty.withColumn("quality", F.lit(1)))).count() == 0


def test_viterbi_against_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves, bounds = rng.normal(size=(13, 2)), rng.normal(size=(2, 2)), np.array([0, 5, 5, 6, 13])
    labels = line_quality.viterbi(scores, bounds, moves)

    def total(path, first):
        return sum(scores[first + t, x] for t, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            best = max(([int(c) for c in np.binary_repr(n, b - a)] for n in range(2 ** (b - a))), key=lambda p: total(p, a))
            assert labels[a:b].tolist() == best


def test_license_notices(spark, odd, empty):
    plain = [(i, prose(i, 80)) for i in range(300)]
    noted = [(1000, prose(1, 70) + "\nReleased under the MIT License."), (1001, "Licensed under the Apache License, Version 2.0.\n" + prose(2, 90)),
             (1002, "we talk about the old license of the river"), (1003, "All rights reserved.\n" + "This work is licensed under the GNU General Public License, version 3.")]
    docs = spark.createDataFrame(plain + noted, "doc_id long, text string")
    model = license_scan.train(docs.where("doc_id < 1000"))
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs, model).collect() if r.licenses}
    assert found == {1000: "mit", 1001: "apache-2.0", 1003: "all-rights-reserved,gpl"}
    assert license_scan.scan_licenses(odd, model).where("licenses <> ''").count() == 0
    assert license_scan.scan_licenses(empty, license_scan.train(empty)).count() == 0


def test_every_notice_names_its_own_family(spark):
    """Also in wordings that the notices of the library do not have."""
    plain = [(i, prose(i, 80)) for i in range(300)]
    other = {
        "Distributed under the GNU Lesser General Public License, version 2.1.": "lgpl", "Licensed under the GNU Affero General Public License.": "agpl",
        "This text is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.": "cc-by-sa", "Licensed under CC BY-SA 3.0.": "cc-by-sa"}
    wanted = [(notice, family) for family, own in license_scan.NOTICES.items() for notice in own] + list(other.items())
    noted = [(1000 + k, f"{prose(k, 90)}\n{notice}\n{prose(k + 500, 90)}") for k, (notice, _) in enumerate(wanted)]
    model = license_scan.train(spark.createDataFrame(plain, "doc_id long, text string"))
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(spark.createDataFrame(plain + noted, "doc_id long, text string"), model).collect()}
    assert [(notice, found[1000 + k]) for k, (notice, _) in enumerate(wanted)] == wanted
    assert not any(found[i] for i, _ in plain)


PLAIN_FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN_FORMATS.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            doubled = [int(c) * 2 - 9 * (int(c) > 4) if k % 2 else int(c) for k, c in enumerate(reversed(number))]
            if {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) < 256,
                    "card": 14 <= len(number) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(number) <= 15}[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


def test_personal_data_by_format(spark, odd, empty):
    texts = ["é mail a.b@c.example_x@d.example, x@@y.z and q@r", "1.2.3.4.5.6.7.8 and 300.1.1.1 or 0001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112; 12345678901234567890123",
             "+1 (017) 555-7713 \U0001f600 +49 30 1234567 +12", "5" * 20_000, "a" * 20_000 + "@b.example", None, "", "x 4539578763621486@mail.example 10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        want = plain_spans(texts[r.doc_id])
        assert r.spans == want and r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(k + ":") for k in PLAIN_FORMATS]
    assert personal_data.find_personal_data(odd).count() == len(odd_rows())
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_by_its_cue(spark):
    known = [(i, f"{prose(i, 8)} telefon +1 (555) 010-{1000 + i} {prose(i + 50, 8)}") for i in range(20)]
    docs = spark.createDataFrame(known + [(90, "my telefon 030-1234567 rings"), (91, "the river 030-1234567 runs")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[90].spans == "other:11:22" and found[91].spans == ""


def test_personal_data_by_several_words_and_by_value(spark):
    """Each word of "call me at" is common, the three together are not; a number after another one is known from elsewhere."""
    known = [(i, f"{prose(i, 8)} me at {prose(i + 90, 5)} call me at +1 (555) 010-{1000 + i} at home call me {prose(i + 50, 8)}") for i in range(20)]
    rest = [(90, "so call me at 030-1234567 now"), (91, "look at 030-1234567 now"), (92, "paid 4111 1111 1111 1111."), (93, "row 77 4111111111111111 12345"), (94, "row 4111111111111112")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(known + rest, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(90, 95)] == ["other:14:25", "", "card:5:24", "other:7:23", ""]


def test_many_matches_in_one_text(spark):
    text = " ".join(f"user{i}@mail.example 2024{i:06d}" for i in range(20_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_email == 20_000 and found.base_sha256 == hashlib.sha256(",".join(s for s in plain_spans(text).split(",") if s.startswith("email")).encode()).hexdigest()


def test_key_filter_misses_no_key(spark):
    keys, others = spark.range(20_000).select(F.col("id").cast("string").alias("k")), spark.range(20_000, 40_000).select(F.col("id").cast("string").alias("k"))
    for most_words, most_alarms in ((key_filter.MOST_WORDS, 2000), (1, 20_000)):
        made = key_filter.key_filter(keys, "k", most_words)
        assert made.flag(keys, F.col("k"), "held").where("held").count() == 20_000
        assert made.flag(others, F.col("k"), "held").where("held").count() <= most_alarms
    assert key_filter.key_filter(keys.limit(0), "k").flag(others, F.col("k"), "held").where("held").count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    base = prose(5, 120)
    rows = [(i, prose(1000 + i, 100), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, base, "en", "s1", 0), (101, base + " ", "en", "s1", 0), (102, base + " more", "en", "s1", 0), (103, "1234", "en", "s1", 0), (104, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        seen.append({r.doc_id for r in docs.collect()})
    assert seen == [set(range(60)) | {100, 101, 102}, set(range(60)) | {100, 101, 102}, set(range(60)) | {100}]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} <= seen[-1]
