"""Booking lifecycle operators: successors, refills, first bookings, chains.

A released booking (rescheduled or cancelled) is one row; its replacement is
a separate row linked only by patient and time proximity, so these are
self-joins of the appointments table. None of them restricts the history to a
report's date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions.rules import live, moved_at
from slotlens.functions.timefns import MICROS, epoch_micros, floor_div, local_day_diff
from slotlens.operators.ranking import best_per_key
from slotlens.session import checkpoint_root

RELEASED = ("RESCHEDULED", "CANCELLED")


def released(appointments: DataFrame) -> DataFrame:
    """Live bookings with status exactly RESCHEDULED or CANCELLED, with ``moved``."""
    return appointments.where(live() & F.col("status").isin(*RELEASED)).withColumn("moved", moved_at())


def successor_links(released_rows: DataFrame, appointments: DataFrame, cfg: Config) -> DataFrame:
    """Link each released booking to the patient's booking created around the move.

    Candidates are live bookings of the same non-NULL patient with another id,
    created within ``moved`` plus or minus the tolerance (inclusive), of any
    provider, type, status or date. The earliest created wins, then the
    smaller id. Band join on (patient, creation-time bin), so a very active
    patient is split across bins; the pick is an aggregate, not a window.

    ``released_rows`` needs id, patient_id, start_time, moved. Returns appt_id,
    successor_id, patient_id, moved_at, successor_created_at, gap_days,
    successor_status.
    """
    tol = cfg.successor_tolerance_minutes * MICROS["minute"]
    width = 2 * tol
    rel = released_rows.where(F.col("patient_id").isNotNull()).select(
        F.col("id").alias("appt_id"),
        "patient_id",
        F.col("moved").alias("moved_at"),
        F.col("start_time").alias("_old_start"),
        epoch_micros("moved").alias("_mu"),
    )
    rel = rel.withColumn(
        "_bin", F.explode(F.sequence(floor_div(F.col("_mu") - tol, width), floor_div(F.col("_mu") + tol, width)))
    )
    cand = appointments.where(live() & F.col("patient_id").isNotNull()).select(
        F.col("id").alias("successor_id"),
        F.col("patient_id").alias("_cpatient"),
        F.col("created_at").alias("successor_created_at"),
        F.col("start_time").alias("_new_start"),
        F.col("status").alias("successor_status"),
        epoch_micros("created_at").alias("_cu"),
    )
    cand = cand.withColumn("_cbin", floor_div(F.col("_cu"), width))
    pairs = rel.join(
        cand,
        (rel["patient_id"] == cand["_cpatient"])
        & (rel["_bin"] == cand["_cbin"])
        & (cand["successor_id"] != rel["appt_id"])
        & (cand["_cu"] >= rel["_mu"] - tol)
        & (cand["_cu"] <= rel["_mu"] + tol),
    )
    best = best_per_key(
        pairs,
        ["appt_id", "patient_id", "moved_at", "_old_start"],
        [F.col("successor_created_at"), F.col("successor_id")],
        ["successor_id", "successor_created_at", "_new_start", "successor_status"],
    )
    return best.select(
        "appt_id",
        "successor_id",
        "patient_id",
        "moved_at",
        "successor_created_at",
        local_day_diff("_old_start", "_new_start", cfg.utc_offset_minutes).alias("gap_days"),
        "successor_status",
    )


def count_later(probes: DataFrame, events: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """For each probe, sum ``measures`` over events of its key created strictly after ``t``.

    ``probes`` carry ``_pid`` (unique), the keys and ``t``; ``events`` carry the
    keys, ``_eid`` and ``t``. Measures are int Columns over event rows.

    Rows are ordered by time within a key's day, probes before events at equal
    times, and running sums are read off at the probes; the totals of the
    key's later days are added from one row per day. A hot key is thus spread
    over its days.
    """
    names = list(measures)
    ev_rows = events.select(
        *keys, "t", F.lit(1).alias("_is_ev"), F.lit(None).cast("long").alias("_pid"),
        *[measures[m].cast("long").alias(m) for m in names],
    )
    pr_rows = probes.select(
        *keys, "t", F.lit(0).alias("_is_ev"), F.col("_pid").cast("long"), *[F.lit(0).cast("long").alias(m) for m in names]
    )
    u = ev_rows.unionByName(pr_rows).withColumn("_day", F.to_date("t"))
    later = Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = u.groupBy(*keys, "_day").agg(*[F.sum(m).alias(m) for m in names])
    days = days.select(*keys, "_day", *[F.coalesce(F.sum(m).over(later), F.lit(0)).alias(f"_later_{m}") for m in names])
    upto = Window.partitionBy(*keys, "_day").orderBy(F.col("t").desc(), F.col("_is_ev").asc())
    upto = upto.rowsBetween(Window.unboundedPreceding, 0)
    u = u.select(*keys, "_day", "_pid", "_is_ev", *[F.sum(m).over(upto).alias(m) for m in names])
    found = u.where(F.col("_is_ev") == 0).join(days, [*keys, "_day"])
    return found.select("_pid", *[(F.col(m) + F.col(f"_later_{m}")).alias(m) for m in names])


def refill_counts(
    released_rows: DataFrame,
    appointments: DataFrame,
    since: Column | None = None,
    kept_statuses: tuple[str, ...] = ("COMPLETED", "MISSED"),
) -> DataFrame:
    """Per released booking: later bookings on the same provider and exact start.

    A later booking is another live appointment (different id) with equal
    provider_id and start_time and created_at strictly after the release.
    Returns id, n_later (any status) and n_kept (status in ``kept_statuses``).
    ``released_rows`` needs id, provider_id, start_time, created_at, moved. A
    refill starts when the released booking did, so the range of start times
    that ``released_rows`` was taken from may be given as ``since``.
    """
    probes = released_rows.select(
        F.col("id").alias("_pid"), "provider_id", "start_time", F.col("moved").alias("t"), "created_at"
    )
    events = appointments.where(live() if since is None else live() & since).select(
        "provider_id", "start_time", F.col("id").alias("_eid"), F.col("created_at").alias("t"), "status"
    )
    counts = count_later(
        probes.drop("created_at"),
        events,
        ["provider_id", "start_time"],
        {"_any": F.lit(1), "_kept": F.when(F.col("status").isin(*kept_statuses), 1).otherwise(0)},
    )
    # The released booking is itself a live appointment; drop it from its own count.
    self_any = F.when(F.col("created_at") > F.col("t"), 1).otherwise(0)
    return probes.join(counts, "_pid", "left").select(
        F.col("_pid").alias("id"),
        (F.coalesce(F.col("_any"), F.lit(0)) - self_any).alias("n_later"),
        F.coalesce(F.col("_kept"), F.lit(0)).alias("n_kept"),
    )


def next_kept(
    released_rows: DataFrame, appointments: DataFrame, kept_statuses: tuple[str, ...] = ("COMPLETED", "MISSED")
) -> DataFrame:
    """Released bookings with ``_first``: when the next kept booking of the same provider and start was created.

    Only live bookings created strictly after the release count; null without
    one. Releases and bookings of a start are laid in order of time and the next
    booking is carried back, so a start with many of both gives no pairs. A
    released booking is never a kept one, hence never its own refill.
    """
    slot = ["provider_id", "start_time"]
    others = [c for c in released_rows.columns if c not in slot]
    kept = appointments.where(live() & F.col("status").isin(*kept_statuses)).select(*slot, F.col("created_at").alias("_created"))
    asked = released_rows.select(*slot, F.struct(*others).alias("_row"), F.col("moved").alias("_at"))
    rows = asked.unionByName(kept.withColumn("_at", F.col("_created")), allowMissingColumns=True)
    # From the last to the first, the latest booking seen is the next one. A release sees none of its own time.
    order = [F.col("_at").desc(), F.col("_row").isNotNull().desc()]
    later = Window.partitionBy(*slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_first", F.last("_created", ignorenulls=True).over(later))
    return found.where(F.col("_row").isNotNull()).select(*slot, "_row.*", "_first")


def first_created(appointments: DataFrame) -> DataFrame:
    """When each known patient's earliest live booking was created."""
    rows = appointments.where(live() & F.col("patient_id").isNotNull())
    return rows.groupBy("patient_id").agg(F.min("created_at").alias("first_created"))


def is_first(cfg: Config) -> Column:
    """1 when a booking was created within the grace period of the patient's first."""
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(cfg.first_booking_grace_seconds))
    return F.when(F.col("created_at") <= F.col("first_created") + grace, 1).otherwise(0).alias("is_first")


def first_booking_flags(appointments: DataFrame, cfg: Config) -> DataFrame:
    """Each live booking of a known patient against the patient's first creation.

    The per-patient minimum is a partial aggregate; the join back is
    many-to-one, which adaptive execution splits when one patient is hot.
    """
    rows = appointments.where(live() & F.col("patient_id").isNotNull())
    return rows.join(first_created(appointments), "patient_id").select(
        F.col("id").alias("appt_id"),
        "patient_id",
        "first_created",
        is_first(cfg),
        *[c for c in rows.columns if c not in ("id", "patient_id")],
    )


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and drop its lineage."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def follow_chains(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Follow successor edges from each chain start to the booking that ended it.

    A start is a linked booking that is nobody's successor. The walk stops at
    a booking without a successor, or before revisiting a booking of the same
    chain. Every round doubles the hops that each booking looks ahead, so the
    number of rounds is the logarithm of the longest chain.
    Returns appt_id, hops, last_id.
    """
    edges = links.select(F.col("appt_id").alias("node"), F.col("successor_id").alias("to"))
    edges = cut_lineage(spark, edges)
    starts = edges.join(edges.select(F.col("to").alias("node")), "node", "left_anti").select("node")
    ahead, endless = _look_ahead(spark, edges)
    ended = ahead.where(~F.col("open")).join(starts, "node", "left_semi")
    ended = ended.select(F.col("node").alias("appt_id"), F.col("hops").cast("int").alias("hops"), F.col("to").alias("last_id"))
    if not endless:
        return ended
    # What is still open leads into a circle, and so many hops ahead lie only bookings of circles.
    around = ahead.where("open").select(F.col("to").alias("node")).distinct()
    circle = ahead.join(around, "node", "left_semi").select("node", F.col("least").alias("circle"))
    circle = cut_lineage(spark, circle)
    sizes = circle.groupBy("circle").agg(F.count(F.lit(1)).alias("size"))
    before = edges.join(circle.select("node"), "node", "left_semi").select(F.col("node").alias("last_id"), F.col("to").alias("entry"))
    entries = circle.join(sizes, "circle").select(F.col("node").alias("entry"), "size").join(before, "entry")
    tails, _ = _look_ahead(spark, edges.join(circle, "node", "left_anti"))
    turned = tails.join(starts, "node", "left_semi").join(entries, F.col("to") == F.col("entry"))
    turned = turned.select(F.col("node").alias("appt_id"), (F.col("hops") + F.col("size") - 1).cast("int").alias("hops"), "last_id")
    return ended.unionByName(turned)


def _look_ahead(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, bool]:
    """Each node's end (``to``) over edges (node, to), one per node, with the hops to it
    and the least node passed; ``open`` marks nodes that never come to an end.
    The second value says whether there are any."""
    ahead = edges.select("node", "to", F.lit(1).cast("long").alias("hops"), F.col("node").alias("least"), F.lit(True).alias("open"))
    ahead, reach, nodes = cut_lineage(spark, ahead), 1, edges.count()
    while True:
        on = ahead.select(
            F.col("node").alias("_at"), F.col("to").alias("_to"), F.col("hops").alias("_hops"),
            F.col("least").alias("_least"), F.col("open").alias("_open"),
        )
        step = ahead.join(on, F.col("open") & (F.col("to") == F.col("_at")), "left")
        ahead = cut_lineage(spark, step.select(
            "node",
            F.coalesce("_to", "to").alias("to"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.least("least", F.coalesce("_least", "least")).alias("least"),
            F.coalesce("_open", F.lit(False)).alias("open"),
        ))
        reach *= 2
        if ahead.where("open").isEmpty():
            return ahead, False
        if reach > nodes:
            return ahead, True
