"""Find licence notices: a trained paragraph classifier, confirmed by comparison with templates.

Lines are cut into paragraphs of at most 40 words. A sparse word n-gram logistic
regression gives each paragraph a chance for every licence family and for
"unknown", the class of ordinary text. It is trained on variants of the notices
below and on ordinary paragraphs of the corpus; a second set of such paragraphs
calibrates how sure it must be to leave "unknown". A prediction counts only if
the words around it match a notice of that family. Where families differ in a word
or two (GPL, LGPL, AGPL), the name in the text settles which of them it is.

NULL and empty texts have no notices. A paragraph counts for one family; ties go
to the first by name. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkmart.llm import bytetext
from sparkmart.llm.tables import bounded_sample

# Common wordings of licence notices, by family.
NOTICES = {
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License."),
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under a Creative Commons Attribution License."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial License."),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under CC BY-NC-ND.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License."),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-SA.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License."),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-ND.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NoDerivatives License."),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-SA.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under a Creative Commons Attribution-ShareAlike License."),
    "cc0": (
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "epl": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU General Public License."),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License."),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain."),
}
# Families whose notices differ in a word or two, and how each is named in lower-case words without punctuation.
RELATIVES = (
    {"agpl": r"gnu affero", "gpl": r"gnu general", "lgpl": r"gnu (lesser|library)"},
    {
        "cc-by": r"\b(cc by|attribution)\b(?! (nc|nd|sa|non ?commercial|no ?deriv\w*|share ?alike)\b)",
        "cc-by-nc": r"\b(by nc|attribution non ?commercial)\b(?! (nd|sa|no ?deriv\w*|share ?alike)\b)",
        "cc-by-nc-nd": r"\b(by nc nd|attribution non ?commercial no ?deriv\w*)\b",
        "cc-by-nc-sa": r"\b(by nc sa|attribution non ?commercial share ?alike)\b",
        "cc-by-nd": r"\b(by nd|attribution no ?deriv\w*)\b",
        "cc-by-sa": r"\b(by sa|attribution share ?alike)\b",
    },
    # Short notices that differ only in the name.
    {"bsd": r"\bbsd\b|redistribution and use", "isc": r"\bisc\b|with or without fee", "mit": r"\bmit\b|free of charge", "unlicense": r"\bunlicense\b|unencumbered"},
)
FAMILIES = tuple(sorted(NOTICES))
UNKNOWN = len(FAMILIES)
PARAGRAPH_WORDS = 40
HASH_BITS = 16
LEAST_MATCH = 0.7
# Most ordinary paragraphs of the calibration set that may leave "unknown".
FALSE_ALARMS = 0.001


@dataclass
class LicenseModel:
    weights: np.ndarray  # n-gram x (families + unknown)
    bias: np.ndarray
    least_chance: float


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First run of each paragraph, all runs' starts, and the runs' weight indices (word, then pair; -1 where a pair would leave the paragraph)."""
    starts, _ = bytetext.runs(data, offsets, bytetext.CLASSES)
    if not len(starts):
        return np.zeros(0, np.int64), starts, np.zeros((0, 2), np.int64)
    edges = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == ord("\n")) + 1]))
    line = np.searchsorted(edges, starts, "right")
    first_of_line = np.searchsorted(line, line)
    opens = (np.arange(len(starts)) - first_of_line) % PARAGRAPH_WORDS == 0
    words = bytetext.run_hashes(data, starts, bytetext.FOLDED)
    shift = np.uint64(64 - HASH_BITS)
    index = np.full((len(starts), 2), -1, np.int64)
    index[:, 0] = words >> shift
    index[:-1, 1] = bytetext.mixed(words[:-1] * np.uint64(31) + words[1:]) >> shift
    index[np.append(np.flatnonzero(opens)[1:], len(starts)) - 1, 1] = -1
    return np.flatnonzero(opens), starts, index


def chances(first: np.ndarray, index: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Chance of every class for each paragraph; the last row of ``weights`` stands for no pair."""
    total = np.add.reduceat(weights[index[:, 0]] + weights[index[:, 1]], first, axis=0)
    total = total / np.sqrt(np.diff(np.append(first, len(index))))[:, None] + bias
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def words_of(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def pairs_of(text: str) -> set[tuple[str, str]]:
    words = words_of(text)
    return set(zip(words, words[1:]))


TEMPLATES = {family: [pairs_of(n) for n in notices] for family, notices in NOTICES.items()}


def template_match(text: str, family: str) -> float:
    """Largest share of a notice's word pairs that the text holds."""
    held = pairs_of(text)
    return max(len(held & pairs) / len(pairs) for pairs in TEMPLATES[family])


def confirmed_family(text: str, odds: np.ndarray) -> tuple[str, float, bool]:
    """The likeliest family or the relative that the text names, its match with a notice, and whether that confirms it."""
    likeliest = FAMILIES[int(odds[:UNKNOWN].argmax())]
    named = next((r for r in RELATIVES if likeliest in r), {likeliest: ""})
    words = " ".join(words_of(text))
    matches = {f: template_match(text, f) for f, name in named.items() if re.search(name, words)}
    best = max(matches, key=lambda f: (matches[f] >= LEAST_MATCH, f == likeliest, matches[f]), default=None)
    return (best, matches[best], True) if best and matches[best] >= LEAST_MATCH else (likeliest, template_match(text, likeliest), False)


def variants(count: int = 60) -> tuple[list[str], list[int]]:
    """Notices with words dropped or strange words around them, and their families."""
    rng, texts, labels = np.random.default_rng(3), [], []
    for label, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            words = notice.split()
            for k in range(count):
                kept = [w for w in words if k == 0 or rng.random() > 0.1]
                around = ["".join(rng.choice(list("abdefghilmnorstu"), 6)) for _ in range(rng.integers(0, 12) if k else 0)]
                cut = int(rng.integers(0, len(around) + 1))
                texts.append(" ".join(around[:cut] + kept + around[cut:]))
                labels.append(label)
    return texts, labels


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = 2000, max_paragraphs: int = 8000) -> LicenseModel:
    """Fit on the notices and on paragraphs of at most ``max_rows`` documents, chosen by hashed ``key``."""
    keys = bounded_sample(docs.select(key), key, max_rows)
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\n]{10,300}"), F.lit(0))
    lines = docs.select(key, text).join(F.broadcast(keys.distinct()), key).select(F.explode(pieces).alias("line")).distinct()
    # A paragraph that holds most of a notice is no example of ordinary text.
    ordinary = [r[0] for r in bounded_sample(lines, "line", max_paragraphs).collect()]
    ordinary = [t for t in ordinary if max(template_match(t, f) for f in FAMILIES) < 0.5]
    known, labels = variants()
    learned = ordinary[::2]
    texts, marks = known + learned, np.array(labels + [UNKNOWN] * len(learned))
    data, offsets = bytetext.utf8(pa.array(texts))
    first, starts, index = paragraphs(data, offsets)
    marks = marks[np.searchsorted(offsets, starts[first], "right") - 1]
    rows = [index[a:b] for a, b in zip(first, np.append(first[1:], len(index)))]
    weights, bias, squares = np.zeros(((1 << HASH_BITS) + 1, UNKNOWN + 1), np.float32), np.zeros(UNKNOWN + 1), np.full((1 << HASH_BITS) + 1, 1e-6)
    order = np.random.default_rng(4)
    for _ in range(3):
        for k in order.permutation(len(rows)):
            miss = chances(np.zeros(1, np.int64), rows[k], weights, bias)[0]
            miss[marks[k]] -= 1
            used = np.unique(rows[k][rows[k] >= 0])
            squares[used] += (miss @ miss) / len(rows[k])
            weights[used] -= 0.5 * miss / np.sqrt(len(rows[k]) * squares[used])[:, None]
            bias -= 0.02 * miss
    weights[-1] = 0
    model = LicenseModel(weights, bias.astype(np.float32), 0.5)
    held = [licence_chance(t, model) for t in ordinary[1::2]]
    return LicenseModel(weights, model.bias, max(0.5, float(np.quantile(held, 1 - FALSE_ALARMS)))) if held else model


def licence_chance(text: str, model: LicenseModel) -> float:
    """Highest chance that a paragraph of the text is a notice of any family."""
    first, _, index = paragraphs(*bytetext.utf8(pa.array([text])))
    return float(1 - chances(first, index, model.weights, model.bias)[:, UNKNOWN].min()) if len(first) else 0.0


def notices(text: Column | str, model: LicenseModel) -> Column:
    """Array column of the notices in a text: ``family``, ``chance``, ``match`` with its template, and whether it is ``confirmed``."""
    kind = pa.list_(pa.struct([("family", pa.string()), ("chance", pa.float64()), ("match", pa.float64()), ("confirmed", pa.bool_())]))

    @arrow_udf("array<struct<family:string,chance:double,match:double,confirmed:boolean>>")
    def scan(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for begin, _, data, offsets in bytetext.blocks(texts):
            first, starts, index = paragraphs(data, offsets)
            if not len(first):
                continue
            sure = chances(first, index, model.weights, model.bias)
            for p in np.flatnonzero(1 - sure[:, UNKNOWN] >= model.least_chance):
                doc = int(np.searchsorted(offsets, starts[first[p]], "right")) - 1
                # A notice may go on in the next paragraph or begin in the one before.
                low, high = max(0, first[p] - PARAGRAPH_WORDS // 2), first[p] + PARAGRAPH_WORDS + PARAGRAPH_WORDS // 2
                a, b = max(offsets[doc], starts[low]), min(offsets[doc + 1], starts[high] if high < len(starts) else len(data))
                family, match, confirmed = confirmed_family(data[a:b].tobytes().decode("utf-8", "ignore"), sure[p])
                out[begin + doc].append({"family": family, "chance": float(1 - sure[p, UNKNOWN]), "match": match, "confirmed": confirmed})
        return pa.array(out, kind)

    return scan(text)


def scan_licenses(docs: DataFrame, model: LicenseModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (confirmed families, sorted, joined by commas; empty if none),
    ``n_notices`` (confirmed paragraphs), ``n_unconfirmed`` and all ``notices``."""
    found = docs.select(F.col(key).alias("doc_id"), notices(text, model).alias("notices"))
    confirmed = F.filter("notices", lambda n: n["confirmed"])
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct(F.transform(confirmed, lambda n: n["family"]))), ",").alias("licenses"),
                        F.size(confirmed).cast("long").alias("n_notices"), (F.size("notices") - F.size(confirmed)).cast("long").alias("n_unconfirmed"), "notices")
