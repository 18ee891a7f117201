"""Find personal data: fixed formats first, then identifiers that keep the same company.

E-mail addresses, IP addresses, card and phone numbers are found by format.
These seeds then teach lexical patterns: the one to three words before or after
them. A pattern scores high when an identifier stands there nearly every time its
words are used and most of those identifiers are known; an unknown identifier is
believed as much as its best pattern. Spark repeats this over the graph of patterns
and identifiers. In the end, unknown identifiers are reported where a trusted
pattern stands beside them, and wherever they are a seed of another text: a card
number that its neighbour hides from the format counts if it stands alone elsewhere.

Everything is built from DataFrame functions. NULL counts as an empty text. An
overlap between kinds is reported for each kind. Repeated rows are reported one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.key_filter import key_filter
from sparkmart.llm.tables import stored

# Each pattern starts only where a match can start, and never gives characters back:
# the matches are those of the plain pattern in the comment, in linear time.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([\x20-]?[0-9])+ with 14 digits or more
    "card": r"[0-9](?:[\x20-]?[0-9]){13}(?:[\x20-]?[0-9])*+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Text that a format's matches always hold; other texts are not searched.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = (*FORMATS, "other")
IDENTIFIER = r"(?<![A-Za-z0-9.@+-])[A-Z]{0,4}[0-9][A-Z0-9]*+(?:[-/.][A-Z0-9]++)*+(?![A-Za-z0-9@])"
SHORTEST_IDENTIFIER = 6
WORD = r"[^\p{L}]+"
# Text beside an identifier that is searched for its patterns, and the words of the longest one.
BESIDE = 60
PATTERN_WORDS = 3

# Numbers summed in one go where matches are put in their places.
PIECE = 64
# Characters of a text that one key stands for when spans are compared.
CELL = 64

ROUNDS = 3
LEAST_SUPPORT = 3
LEAST_SCORE = 0.5


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def totals_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    An array that grows by one item is copied each time, so sums run within short pieces and over the pieces.
    """
    none = F.array().cast("array<int>")

    def running(values: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), none.alias("out"))
        return F.aggregate(values, first, lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")), lambda acc: acc["out"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda acc, n: acc + n)

    def over_pieces(pieces: Column) -> Column:
        return F.flatten(F.zip_with(pieces, running(F.transform(pieces, total), F.lit(0)), running))

    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / PIECE)), lambda i: F.slice(numbers, (i * PIECE + 1).cast("int"), PIECE))
    return F.when(F.size(numbers) > PIECE, named(pieces, over_pieces)).otherwise(running(numbers, F.lit(0)))


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their place in code points: array of ``value``, ``start``, ``end``, ``before``, ``after``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<value:string,start:int,end:int,before:string,after:string>>")

    def places(parts: Column) -> Column:
        # Each match with the text before and after it.
        matches = F.arrays_zip(parts["found"].alias("v"), F.slice(parts["gaps"], F.lit(1), F.size(parts["found"])).alias("g"), F.slice(parts["gaps"], F.lit(2), F.size(parts["found"])).alias("h"))
        lengths = F.transform(matches, lambda x: F.length(x["g"]) + F.length(x["v"]))
        return F.zip_with(matches, named(lengths, totals_before), lambda x, at: F.struct(
            x["v"].alias("value"), (at + F.length(x["g"])).alias("start"), (at + F.length(x["g"]) + F.length(x["v"])).alias("end"),
            F.right(x["g"], F.lit(BESIDE)).alias("before"), F.left(x["h"], F.lit(BESIDE)).alias("after")))

    return F.when(text.rlike(pattern), named(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps")), places)).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a number of digits is right."""
    backwards = F.reverse(number)

    def worth(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    "card": lambda v: F.when(F.length(digits(v)) <= 19, passes_luhn(digits(v))).otherwise(False),
    "phone": lambda v: F.length(digits(v)).between(10, 15),
}


def format_matches(text: Column, kind: str) -> Column:
    """Valid matches of one kind, in order of place."""
    searched = F.when(text.contains(HINTS[kind]), text).otherwise("") if HINTS[kind] else text
    return F.filter(located(searched, FORMATS[kind]), lambda m: VALID[kind](m["value"]))


def scan(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One pass over the texts: the matches of every format, and strings that look like identifiers (``looks``)."""
    body = F.coalesce(F.col(text), F.lit(""))
    looks = F.filter(located(body, IDENTIFIER), lambda m: F.length(digits(m["value"])) >= SHORTEST_IDENTIFIER)
    return stored(docs.select(F.col(key).alias("doc_id"), F.monotonically_increasing_id().alias("row"), *[format_matches(body, k).alias(k) for k in FORMATS], looks.alias("looks")), "identifiers")


def matches_of(found: DataFrame, matches: Column) -> DataFrame:
    """One row per match: ``row``, ``value`` (without the signs that only group digits), ``start``, ``end``, ``before``, ``after``."""
    return found.select("row", F.explode(matches).alias("m")).select("row", F.regexp_replace("m.value", r"[\x20()+-]", "").alias("value"), "m.start", "m.end", "m.before", "m.after")


def unknown_identifiers(found: DataFrame) -> DataFrame:
    """Matches of ``looks`` that touch no match of a format."""
    def by_cell(matches: DataFrame) -> DataFrame:
        cells = F.sequence(F.floor(F.col("start") / CELL), F.floor((F.col("end") - 1) / CELL))
        return matches.select("row", "start", "end", F.explode(cells).alias("cell"))

    looks = matches_of(found, F.col("looks"))
    known = by_cell(matches_of(found, F.concat(*[F.col(k) for k in FORMATS]))).select(F.col("row"), F.col("cell"), F.col("start").alias("from"), F.col("end").alias("until"))
    covered = by_cell(looks).join(known, ["row", "cell"]).where((F.col("from") < F.col("end")) & (F.col("start") < F.col("until"))).select("row", "start")
    return stored(looks.join(covered, ["row", "start"], "left_anti"), "unknown-identifiers")


def patterns_beside(before: Column, after: Column) -> Column:
    """Patterns of an identifier: array of ``side`` and ``words``, the one to three words next to it on that side."""
    def words(beside: Column, near: str) -> Column:
        return F.when(beside.rlike(near), F.regexp_extract_all(F.lower(beside), F.lit(r"\p{L}+"), F.lit(0)))

    def joined(words: Column, first: Column, count: int) -> Column:
        return F.when(F.size(words) >= count, F.array_join(F.slice(words, first, F.lit(count)), " "))

    left, right = words(before, r"\p{L}{2,}\P{L}{0,3}$"), words(after, r"^\P{L}{0,3}\p{L}{2,}")
    every = [F.struct(F.lit(side).alias("side"), joined(w, F.lit(-n if side == "before" else 1), n).alias("words"))
             for side, w in (("before", left), ("after", right)) for n in range(1, PATTERN_WORDS + 1)]
    return F.filter(F.array(*every), lambda p: p["words"].isNotNull())


def word_runs(text: Column) -> Column:
    """Every one to three words in a row of a text."""
    def runs(words: Column) -> Column:
        def longer(shorter: Column, n: int) -> Column:
            return F.zip_with(shorter, F.slice(words, F.lit(n), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))

        return named(longer(words, 2), lambda pairs: F.flatten(F.array(words, pairs, longer(pairs, 3))))

    return named(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD), runs)


def use_counts(texts: DataFrame, patterns: DataFrame, text: str) -> DataFrame:
    """How often the ``words`` of the patterns occur at all, over every text: ``words``, ``times``."""
    wanted = stored(patterns.select("words").distinct(), "pattern-words")
    used = texts.select(F.explode(word_runs(F.col(text))).alias("words"))
    possible = key_filter(wanted, "words").flag(used, F.col("words"), "wanted").where("wanted")
    return possible.groupBy("words").agg(F.count("*").alias("times")).join(wanted, "words", "left_semi")


def score_patterns(found: DataFrame, unknown: DataFrame, texts: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Iterate over the graph of patterns and identifiers: ``side``, ``words``, ``score`` of the patterns, and ``value``, ``seed`` (1 or 0) of all identifiers."""
    known = matches_of(found, F.concat(*[F.col(k) for k in FORMATS])).withColumn("seed", F.lit(1.0))
    seen = known.unionByName(unknown.withColumn("seed", F.lit(0.0)))
    values = stored(seen.groupBy("value").agg(F.max("seed").alias("seed")), "identifier-values")
    placed = seen.select("value", F.explode(patterns_beside(F.col("before"), F.col("after"))).alias("p")).select("value", "p.*")
    graph = stored(placed.groupBy("side", "words", "value").agg(F.count("*").alias("uses")), "pattern-graph")
    patterns = stored(graph.groupBy("side", "words").agg(F.count("*").alias("support"), F.sum("uses").alias("uses")).where(F.col("support") >= LEAST_SUPPORT), "patterns")
    rated = patterns.join(use_counts(texts, patterns, text), "words").select("side", "words", F.least(F.lit(1.0), F.col("uses") / F.col("times")).alias("rate"))
    # A score is at most the rate, so other patterns can never be trusted.
    rates = stored(rated.where(F.col("rate") >= LEAST_SCORE), "pattern-rates")
    graph = stored(graph.join(rates, ["side", "words"]).select("side", "words", "value", "rate"), "pattern-graph")
    beliefs = values.withColumn("belief", F.col("seed"))
    for _ in range(ROUNDS):
        scores = stored(graph.join(beliefs, "value").groupBy("side", "words").agg((F.avg("belief") * F.max("rate")).alias("score")), "pattern-scores")
        best = graph.join(scores, ["side", "words"]).groupBy("value").agg(F.max("score").alias("score"))
        beliefs = stored(values.join(best, "value", "left").select("value", "seed", F.greatest("seed", F.coalesce("score", F.lit(0.0))).alias("belief")), "beliefs")
    return scores, values


def labels(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"], s["end"])), ",")


def spans_of(column: str, kind: str) -> Column:
    return F.transform(column, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind) + 1).alias("kind"), m["end"].alias("end")))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` of the
    spans found by format, ``spans`` with the learned ones as well, and ``n_other``, the number of the latter."""
    found = scan(docs, text, key)
    unknown = unknown_identifiers(found)
    scores, values = score_patterns(found, unknown, docs, text)
    trusted = scores.where(F.col("score") >= LEAST_SCORE).select("side", "words")
    place = unknown.select("row", "start", "end", F.explode(patterns_beside(F.col("before"), F.col("after"))).alias("p")).select("row", "start", "end", "p.*")
    believed = place.join(trusted, ["side", "words"], "left_semi").select("row", "start", "end").unionByName(
        unknown.join(values.where("seed = 1"), "value", "left_semi").select("row", "start", "end")).distinct()
    learned = believed.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("learned"))
    base = F.concat(*[spans_of(k, k) for k in FORMATS])
    added = F.coalesce("learned", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return found.join(stored(learned, "learned-identifiers"), "row", "left").select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(labels(base), 256).alias("base_sha256"), labels(F.concat(base, added)).alias("spans"), F.size(added).cast("long").alias("n_other"))
