"""Lexical search, repeated passages and spelling variants against brute force, on made-up texts and odd rows."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkmart.llm import induced_sorting, lexical_search, repeated_passages, spelling_variants

SCHEMA = "doc_id long, text string, word string, score long, mark string, anchor long, query int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(seed, count, letters="abcdé"):
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list(letters), rng.integers(3, 8))) for _ in range(60)]
    return " ".join(rng.choice(vocabulary, count))


def odd_texts():
    """Copies, edited copies, shared passages, runs of one letter, NULLs, repeated ids, and one very long text."""
    base = made_up(1, 60)
    shared = made_up(2, 25)
    texts = [(1, base), (2, base), (3, base.replace("a", "A", 3)), (4, made_up(3, 30) + shared + made_up(4, 30)), (5, shared + " " + shared), (6, None), (7, ""),
             (8, "a" * 300), (9, "b" + "a" * 200), (10, "Kurz, aber 12 Wörter-Teile: x_y"), (11, base), (11, base), (12, made_up(5, 60_000)), (None, base), (None, None)]
    return [(i, t, "w", 1, "m", 2, 3) for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_texts(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("memory", [0, induced_sorting.MEMORY])
def test_suffix_order_and_common_prefixes(memory, monkeypatch):
    monkeypatch.setattr(induced_sorting, "MEMORY", memory)
    rng = np.random.default_rng(8)
    for trial in range(150):
        text = rng.integers(1, int(rng.integers(2, 6)), int(rng.integers(1, 80)))
        text = np.append(np.tile(text, 1 + trial % 3), 0).astype(np.uint16)
        order, common = induced_sorting.suffix_order(text, 200, True)
        suffixes = [text[i:].tolist() for i in order]
        assert suffixes == sorted(suffixes) and len(suffixes) == len(text)
        for a, b, shared in zip(suffixes, suffixes[1:], common[1:]):
            assert shared == next(k for k in range(len(a) + 1) if k == len(a) or a[k] != b[k])


def test_repeated_passages_are_removed_byte_by_byte(odd, empty):
    got = repeated_passages.remove_repeats(odd).collect()
    assert len(got) == len(odd_texts())
    first = {}
    data = {i: (t or "").encode() for i, t, *_ in odd_texts() if i is not None}
    for i, text in data.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    for row in got:
        if row.doc_id is None:
            assert not row.removed
            continue
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < row.doc_id:
                gone[k:k + 50] = True
        assert row.kept == bytes(np.frombuffer(text, np.uint8)[~gone]) and row.n_bytes == len(text)
        assert sum(s.end - s.begin for s in row.removed) == gone.sum()
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_texts_are_cut_without_shuffling_passages_again(odd):
    """Texts take much disk on their way to the last join; passages must not lie beside them there."""
    read = {path.split("/")[-2].rsplit("-", 1)[0] for path in repeated_passages.remove_repeats(odd).inputFiles()}
    assert read == {"repeated-spans"}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_search_equals_scoring_every_document(spark, odd, empty):
    items = [(1, made_up(1, 8)), (2, "wörter TEILE"), (3, None), (3, made_up(2, 5)), (4, "nowhere-to-be-found")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = defaultdict(list)
    for r in lexical_search.search(odd, queries, k=4).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.score, r.doc_id))
    counts = [(i, Counter(terms(t))) for i, t, *_ in odd_texts() if terms(t)]
    documents, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    for item, text in items:
        found = []
        for i, c in counts:
            norm = 75 + 25 * sum(c.values()) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm)) for w in terms(text) if w in c)
            if score:
                found.append((score, i))
        if text is not None:
            assert got[item] == sorted(found, key=lambda x: (-x[0], x[1] is None, x[1]))[:4]
    assert lexical_search.search(empty, queries).count() == 0
    assert lexical_search.search(odd, queries.limit(0)).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark, odd, empty):
    runs = ["house"] * 40 + ["houses"] * 18 + ["hause"] * 9 + ["haause"] * 4 + ["Houße"] * 3 + ["aabaa"] * 5 + ["aaabaa"] * 5 + ["aabaaa"] * 12 + ["rare"] * 9 + ["couses"] * 2
    docs = odd.unionByName(spark.createDataFrame([(100 + k, w, "w", 1, "m", 2, 3) for k, w in enumerate(runs)], SCHEMA))
    counts = Counter()
    for r in docs.select("doc_id", "text").collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 97 == 0 else word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    got = {r.word: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert set(got) == set(words) and "haause" in words
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root, words[w], len(near[w]), words.get(form[w]))
    assert spelling_variants.spelling_variants(empty).count() == 0
