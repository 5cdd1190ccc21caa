"""Mix sources to target shares along a training curriculum.

Every source has a weight that changes over the course of training. The
integral of its schedule is its share of all words; the running integral says
how many of its words are wanted by any moment. Inverting that demand turns a
document's place in its source's word count into its moment in training, and
sorting by moment gives the training order. Sources too small for their share
are repeated up to a limit and the rest is shared out among the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.llm.storage import saved
from slotlens.llm.words import n_words

# Weights at evenly spaced moments from start to end, dealt to sources in name
# order. They average 5, 2 and 1: broad sources lead, special ones come late.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0, 1, 2))
MOST_REPEATS = 3
BUCKETS = 1024


def mean_weight(schedule: Sequence[float]) -> float:
    """The integral over training of the weight, drawn straight between its points."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:], strict=False)) / (len(schedule) - 1)


def moment(schedule: Sequence[float], share: Column) -> Column:
    """When, from 0 to 1, the schedule has asked for ``share`` of all that it asks for."""
    steps = len(schedule) - 1
    wanted = share * mean_weight(schedule) * steps  # in areas of steps one wide
    found, before = F.lit(1.0), sum((a + b) / 2 for a, b in zip(schedule, schedule[1:], strict=False))
    for k in reversed(range(steps)):
        a, b = schedule[k], schedule[k + 1]
        after, before = before, before - (a + b) / 2
        area = F.greatest(wanted - before, F.lit(0.0))
        root = a + F.sqrt(F.greatest(a * a + 2 * (b - a) * area, F.lit(0.0)))
        inside = F.when(root > 0, 2 * area / root).otherwise(0.0)
        found = F.when(wanted <= after, (k + F.least(inside, F.lit(1.0))) / steps).otherwise(found)
    return found


def source_targets(sized: DataFrame, schedules: Sequence[Sequence[float]], most_repeats: int) -> DataFrame:
    """One row per source: source, source_size, target, schedule (its number).

    All targets add up to the size of all sources. A source is capped at
    ``most_repeats`` times its size; the others share what is left by weight,
    so their targets are one common level times their weight. Going through
    sources from the first to reach its cap, that level rises up to the last
    capped source and never after, hence it is the largest seen.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(order) - 1) % len(schedules)
    s = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("schedule", number)
    s = s.withColumn("_weight", F.element_at(F.lit([float(mean_weight(x)) for x in schedules]), F.col("schedule") + 1))
    s = s.withColumn("_cap", (F.col("source_size") * most_repeats).cast("double"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    s = s.withColumn("_level", left / weights)
    target = F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_weight"))
    return s.select("source", "source_size", target.alias("target"), "schedule")


def plan_mix(
    spark: SparkSession,
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """How often each document is trained on, and when.

    A source's documents are laid end to end in a fixed shuffled order, again
    and again, and those whose middle lies before the target are taken. So
    each source comes within half a document of its target. Returns doc_id,
    copy_of (1, 2... among rows that repeat a doc_id), size in words,
    source_size, target, taken (words, repeats counted) and moments (one for
    each time it is taken). Null texts have size 0, null sources form one
    source; an empty table gives no rows. The running word count is built from
    totals of hashed buckets, so a large source is spread over many tasks.
    """
    sized = docs.select("doc_id", "source", n_words("text").alias("size"))
    copies = Window.partitionBy("doc_id").orderBy("source", "size")
    sized = sized.withColumn("copy_of", F.row_number().over(copies))
    order = F.xxhash64("doc_id", "copy_of")
    sized = saved(spark, sized.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS))), "sizes")

    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_size"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    targets = source_targets(sized, schedules, most_repeats).withColumnRenamed("source", "_source")
    buckets = buckets.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_at"), "_before", "source_size", "target", "schedule"
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "copy_of")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at"))
    )
    middle = F.col("_before") + F.col("_inside") + F.col("size") / 2
    times = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    times = F.when(F.col("size") > 0, F.greatest(F.least(times, F.lit(most_repeats)), F.lit(0))).otherwise(0)

    def when(lap: Column) -> Column:
        share = (F.col("_middle") + lap * F.col("source_size")) / F.col("target")
        found = F.lit(None).cast("double")
        for k, schedule in enumerate(schedules):
            found = F.when(F.col("schedule") == k, moment(schedule, share)).otherwise(found)
        return found

    placed = placed.withColumn("_middle", middle).withColumn("_times", times.cast("int"))
    laps = F.when(F.col("_times") > 0, F.sequence(F.lit(0), F.col("_times") - 1)).otherwise(F.array().cast("array<int>"))
    return placed.select(
        "doc_id",
        "copy_of",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("_times")).alias("taken"),
        F.transform(laps, when).alias("moments"),
    )


def mix_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The plan of every document in training order; those never taken come last."""
    plan = plan_mix(spark, docs).withColumn("moment", F.get("moments", F.lit(0)))
    plan = plan.select("doc_id", "size", "source_size", "target", "taken", "moment", "moments")
    return plan.orderBy(F.col("moment").asc_nulls_last(), "doc_id")


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The training set: each document as often as it is taken, sorted by moment, with its columns as they were."""
    plan = plan_mix(spark, docs).select(F.col("doc_id").alias("_id"), F.col("copy_of").alias("_copy"), "moments")
    rows = docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    copies = Window.partitionBy("doc_id").orderBy("row.source", n_words("row.text"))
    rows = rows.withColumn("_of", F.row_number().over(copies))
    taken = rows.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_of") == F.col("_copy")))
    return taken.select("row", F.explode("moments").alias("moment")).orderBy("moment").select("row.*")
