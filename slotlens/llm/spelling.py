"""Spelling variants: rare words one edit away from a much more frequent one.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Such an edit damages one half of a word at most. So the
shorter word gives its two halves as chunks, the other word the parts of its
own that lie at the same places or one further on, and near words agree in
one of them. Many words share a half, though ("inter..." is one). The damaged
half is therefore halved again, of which one part is whole too, and words meet
by both the chunk and that part. What then meets is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.storage import saved

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 7
FEWEST = 2
TIMES_AS_FREQUENT = 10


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """How often each word occurs in ``docs`` (column text): word, n.

    A word is a whole run of Latin letters, with A-Z in lower case. Those of
    fewer than ``shortest`` characters or ``fewest`` occurrences are left out.
    Null and empty texts hold no words.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def _whole_parts(length: Column, longer: int) -> Column:
    """What is left of ``word`` without each of its quarters, hashed with the quarter's number.

    The quarters are those of a word of ``length``; ``word`` has ``longer``
    characters more, all of them in the quarter that is left out.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[
        F.xxhash64(
            length,
            F.lit(quarter),
            F.substring("word", F.lit(1), cuts[quarter]),
            F.substring("word", cuts[quarter + 1] + longer + 1, length),
        )
        for quarter in range(4)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: word, n, other, other_n."""
    length = F.char_length("word").cast("int")
    short = words.select("word", "n", F.explode(_whole_parts(length, 0)).alias("key"))
    long = [words.select("word", "n", F.lit(k).alias("longer"), F.explode(_whole_parts(length - k, k)).alias("key")) for k in (0, 1)]
    long = long[0].unionByName(long[1]).withColumnsRenamed({"word": "other", "n": "other_n"})
    near = ((F.col("longer") == 1) | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    return short.join(long, "key").where(near).select("word", "n", "other", "other_n").distinct()


def group_spellings(spark: SparkSession, words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The accepted form of every word of ``words`` (word, n; each word once).

    A word's form is its most frequent near word, the first in order of
    characters among equals, if that is at least ``times`` as frequent; else
    null. Returns word, form, root (the last word that forms lead to, the word
    itself without one), n, n_near (near words) and form_n. Null words are
    dropped; an empty table gives no rows.
    """
    words = saved(spark, words.select("word", "n").where(F.col("word").isNotNull()), "words")
    pairs = near_words(words)
    turned = pairs.select(F.col("other").alias("word"), "other_n", F.col("word").alias("other"), F.col("n").alias("near_n"))
    both = pairs.select("word", "n", "other", F.col("other_n").alias("near_n")).unionByName(turned.withColumnRenamed("other_n", "n"))
    best = both.groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "other")).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    best = best.select(
        "word", "n_near", F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")
    )
    best = saved(spark, best, "forms")
    roots = _last_forms(spark, best.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    found = words.join(best, "word", "left").join(roots, "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def _last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Where the forms lead to. Each form is more frequent than the one before, so there are no circles."""
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = forms.join(on, "root", "left")
        forms = saved(spark, step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")
