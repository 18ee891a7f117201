"""Spelling variants of the words of a corpus, found with permuterm rotations.

A word with an end mark is turned in all ways: ``house`` gives ``house$``,
``ouse$h``, ``use$ho`` and so on. Two words that differ in one letter share a
rotation up to its last letter, which is the letter they differ in; a word that
lacks this letter has the shared part itself as a rotation. So each rotation is
entered under itself and under its prefix without the last letter, and near
words meet under one key. A key holds at most one word for each letter of the
alphabet and one without, so no group grows with the corpus, and each member
needs only the two most frequent words of its group, not all pairs.

Everything here is a DataFrame operation. Words are distinct from the start, so
repeated rows, hot words and copied documents only raise counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "([a-zÀ-ÿ]+)"
END = "$"
DROP_ONE_IN = 97


def with_slips(run: Column, doc_id: Column) -> Column:
    """``run`` with one letter missing in one of 97 cases, fixed by the hash of document and run."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = F.pmod(h, F.length(run)).cast("int")
    return F.when(h % DROP_ONE_IN == 0, F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))).otherwise(run)


def word_counts(docs: DataFrame, text: str = "text", key: str = "doc_id", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word``, ``n``: words of at least ``least_length`` letters with their occurrences, if ``least_count`` or more.

    NULL texts have no words; NULL ids count as empty ones.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(LETTERS), F.lit(1))
    words = docs.select(F.col(key).alias("doc_id"), F.explode(runs).alias("run")).select(with_slips(F.col("run"), F.col("doc_id")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``: minus the count of its most frequent near word, ``word``: that word)
    for every word that has a near one."""
    marked = F.concat("word", F.lit(END))
    turned = words.select("n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length(marked)),
        lambda i: F.concat(F.substring(marked, i, F.length(marked)), F.substring(marked, F.lit(1), i - 1)))).alias("rotation"))
    # Under itself, a rotation stands for the word without the letter in question.
    last = F.right("rotation", F.lit(1))
    shorter = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("key"), last.alias("letter"))
    whole = F.struct(F.col("rotation").alias("key"), F.lit("").alias("letter"))
    entries = turned.select("n", F.explode(F.when(last == END, F.array(whole)).otherwise(F.array(whole, shorter))).alias("e")).select("e.*", "n")

    groups = entries.groupBy("key").agg(F.collect_list(F.struct("letter", "n")).alias("members")).where(F.size("members") > 1)
    before, after = F.substring_index("key", END, -1), F.substring_index("key", END, 1)
    # A letter added to a run of equal letters fits at each place of the run; only the first place counts.
    members = groups.select(F.array_sort(F.transform("members", lambda m: F.struct(
        (-m["n"]).alias("less"), F.concat(before, m["letter"], after).alias("word"),
        (m["letter"] == "").alias("lacks"), ((m["letter"] != "") & ~F.endswith(before, m["letter"])).alias("first")))).alias("members"))
    lacking = F.exists("members", lambda m: m["lacks"]).cast("int")
    firsts = F.size(F.filter("members", lambda m: m["first"]))
    found = members.select("members", lacking.alias("lacking"), firsts.alias("firsts"), F.explode("members").alias("m")).select(
        F.col("m.word").alias("word"),
        F.when(F.col("m.lacks"), F.col("firsts")).otherwise(
            F.size("members") - 1 - F.col("lacking") + F.when(F.col("m.first"), F.col("lacking")).otherwise(0)).alias("near"),
        F.when(F.col("members")[0]["word"] == F.col("m.word"), F.col("members")[1]).otherwise(F.col("members")[0]).alias("other"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("other.less", "other.word")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word``, ``root`` from ``word``, ``form``: where following the forms ends.

    Each round doubles the steps followed. A form is at least twice as frequent as
    its word, so chains are short and never circular.
    """
    steps = stored(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "variant-steps")
    while True:
        onward = steps.select(F.col("word").alias("from"), F.col("root").alias("to"))
        joined = stored(steps.join(onward, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")), "variant-steps")
        steps = joined.select("word", "root")
        if not joined.where("moved").take(1):
            return steps


def spelling_variants(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per word: ``word``, ``form`` (its most frequent near word, if at least twice as frequent), ``root``
    (the end of the chain of forms, or the word), ``n``, ``n_near`` (its near words), ``form_n``."""
    words = stored(word_counts(docs, text, key), "words")
    best = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best"))
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", best["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-best["less"]).alias("form_n")), "word-forms")
    return formed.join(last_forms(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
