"""Connected components of a graph held as a table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.storage import saved


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over ``edges`` (columns a and b, long).

    Labels only ever fall: each round an edge passes the smaller label of its
    ends to both ends and to the larger label itself, and every node then takes
    its label's label. Chains shrink by more than half a round. Labels are
    written each round, so both sides of every join are plain tables and
    adaptive execution can split a node with very many edges. Returns node and
    component for nodes with an edge; only a yes or no per round reaches the driver.
    """
    edges = saved(spark, edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = saved(spark, nodes.withColumn("component", F.col("node")), "labels")
    while True:
        left = labels.select(F.col("node").alias("a"), F.col("component").alias("la"))
        right = labels.select(F.col("node").alias("b"), F.col("component").alias("lb"))
        apart = edges.join(left, "a").join(right, "b").where(F.col("la") != F.col("lb"))
        lower = apart.select(
            F.explode(F.array("a", "b", F.greatest("la", "lb"))).alias("node"), F.least("la", "lb").alias("lower")
        )
        lower = lower.groupBy("node").agg(F.min("lower").alias("lower"))
        least = F.least("component", F.coalesce("lower", "component"))
        moved = labels.join(lower, "node", "left").select(
            "node", least.alias("component"), (least < F.col("component")).alias("moved")
        )
        moved = saved(spark, moved, "labels")
        if moved.where("moved").isEmpty():
            return labels
        up = moved.select(F.col("node").alias("component"), F.col("component").alias("up"))
        labels = saved(spark, moved.join(up, "component").select("node", F.col("up").alias("component")), "labels")


def block_pairs(rows: DataFrame, group: list[str], key: str, block_rows: int | Column) -> DataFrame:
    """Deal each group to tasks so that any two of its rows meet in one, none larger than two blocks.

    A group of up to ``block_rows`` rows is one task. A larger one is cut into
    hashed blocks and each pair of blocks is a task. Adds _low and _high, the
    blocks that meet, and _block, the row's own.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    on = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    on = on.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (
        on.withColumn("_low", F.least("_block", "_other"))
        .withColumn("_high", F.greatest("_block", "_other"))
        .drop("_blocks", "_other")
    )


def task_rows(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The rows of each task in turn, from batches sorted by ``keys``."""
    task, held = None, []
    for batch in batches:
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for end in range(1, len(rows) + 1):
            if end < len(rows) and rows[end] == rows[start]:
                continue
            if held and rows[start] != task:
                yield task, pa.Table.from_batches(held)
                held = []
            task = rows[start]
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield task, pa.Table.from_batches(held)
