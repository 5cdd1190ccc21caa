"""Near-duplicate vectors, found by comparing all vectors of a label.

The vectors of a label are dealt to tasks in large blocks, so that any two meet
once and each vector is sent only as often as its label has blocks. A task
multiplies strips of unit vectors in single precision, which settles all pairs
but those right at the limit; these are compared again in double precision.
Links are counted where they are found and pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.components import block_pairs, components, task_rows
from slotlens.llm.storage import saved

COSINE = 0.93
BLOCK_NUMBERS = 1 << 22  # components of all vectors in a block
STRIP_PAIRS = 1 << 21  # pairs compared at a time
EXACT_NUMBERS = 1 << 20  # components compared at a time in double precision
SLACK = 1e-4  # more than single precision can be off
TASK = ["label", "size", "_low", "_high"]


def comparable(vector: str, label: str) -> Column:
    """Vectors that can link at all: with a label, not empty or zero, every component a finite number."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    some = F.exists(x, lambda v: v != 0)
    return F.coalesce(F.col(label).isNotNull() & ~bad & some, F.lit(False))


def cosines(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    found, step = np.empty(len(a)), EXACT_NUMBERS // vectors.shape[1] + 1
    for i in range(0, len(a), step):
        x, y = (vectors[rows[i : i + step]].astype(float) for rows in (a, b))
        norms = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
        found[i : i + step] = (x * y).sum(axis=1) / norms
    return found


def close_pairs(vectors: np.ndarray, side: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the linked pairs, a strip of rows at a time.

    ``side`` tells apart the two blocks of rows that meet in this task; if there
    are two, only pairs across count.
    """
    wide = vectors.astype(float)
    unit = (wide / np.sqrt((wide * wide).sum(axis=1))[:, None]).astype(np.float32)
    del wide
    two = side.min() != side.max()
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    ours, theirs = unit[left], unit[right]
    step = STRIP_PAIRS // len(right) + 1
    for start in range(0, len(left), step):
        skipped = 0 if two else start
        alike = ours[start : start + step] @ theirs[skipped:].T
        a, b = np.nonzero(alike >= cosine - SLACK)
        if not two:
            a, b = a[a < b], b[a < b]
        unsure = np.flatnonzero(alike[a, b] < cosine + SLACK)
        a, b = left[a + start], right[b + skipped]
        linked = np.ones(len(a), bool)
        linked[unsure] = cosines(vectors, a[unsure], b[unsure]) >= cosine
        if linked.any():
            yield a[linked], b[linked]


def join_rows(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Update the smallest row that each row reaches by pairs ``a``, ``b``."""
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(least, high[apart], low[apart])
        while (least[least] != least).any():
            least = least[least]
    return least


def deal(vectors: DataFrame) -> DataFrame:
    """Each vector once for every block of its label that it is compared with."""
    return block_pairs(vectors, TASK[:2], "node", F.lit(BLOCK_NUMBERS) / F.col("size"))


def count_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Per task and vector with a link there: node, links, and a smaller node it reaches (or itself)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, size, *_), rows in task_rows(batches, TASK):
            numbers = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
            side, copies, node = (rows.column(c).to_numpy() for c in ("_block", "copies", "node"))
            links, least = np.zeros(len(node)), np.arange(len(node))
            for a, b in close_pairs(numbers, side, cosine):
                links += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                least = join_rows(least, a, b)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(node[least][some])],
                names=["node", "links", "reach"],
            )

    # Rows come by node, so the smallest row is the smallest node.
    dealt = deal(vectors).repartition(*TASK).sortWithinPartitions(*TASK, "node")
    return dealt.mapInArrow(count, "node long, links long, reach long")


def near_vectors(spark: SparkSession, table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Equal vectors are compared once and
    counted as often as they occur. Vectors without a label, null, empty or
    zero ones and those with a null or non-finite component have no links and
    are kept; vectors of different length never link.
    """
    rows = table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    rows = rows.withColumn("able", comparable("vector", "label"))
    same = rows.where("able").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    same = saved(spark, same.withColumn("size", F.size("vector")), "vectors")
    found = saved(spark, count_links(same, cosine), "links")
    joined = components(spark, found.select(F.col("node").alias("a"), F.col("reach").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node", "left")
    nodes = same.join(links, "node", "left").select(
        F.lit(True).alias("able"), "label", "vector", "node", "copies", "links", "component"
    )
    result = rows.join(nodes, ["able", "label", "vector"], "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
