"""A Merkle tree over the rows of a table, and the proof that ties every row to its root.

Rows of one group (a source, say) are the leaves of that group's tree, and the
tops of those trees are the leaves of one tree above them. Every node is the
SHA-256 of its children's digests, FANOUT of them.

Nodes are labelled by level and place. Digests travel forward in time, from
each node to its parent's later label, through a priority queue ordered by
label: a task keeps the queue of a block of 16 ** LEVELS nodes, and the queue
between blocks is the shuffle, sorted the same way. A sweep in reversed order
then hands every node its parent's proof, to which it adds its own siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from slotlens.llm.components import task_rows
from slotlens.llm.storage import saved

FANOUT = 16
LEVELS = 3
BLOCK_BITS = 12  # FANOUT ** LEVELS nodes a block
ROWS_OUT = 512

PROOF = "array<struct<before: string, after: string>>"
Label = tuple[int, int]
Step = tuple[str, str]


def record_hash(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each as its length in bytes, a colon and the value; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def levels_to_climb(size: int) -> int:
    """Levels of a tree with ``size`` nodes left that one sweep builds."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[list[tuple[Label, list[str]]], str]:
    """What each node above ``digests`` received from its children, in label order, and the top's digest."""
    queue = [((1, place // FANOUT), place, digest) for place, digest in enumerate(digests)]
    received = []
    while queue[0][0][0] <= levels:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        received.append((label, run))
        digest = hashlib.sha256("".join(run).encode()).hexdigest()
        heappush(queue, ((label[0] + 1, label[1] // FANOUT), label[1], digest))
    return received, queue[0][2]


def sweep_down(received: list[tuple[Label, list[str]]], levels: int, above: list[Step]) -> list[list[Step]]:
    """The proof of every lowest node, given the top's own."""
    proofs = {(levels, 0): above}
    for (level, place), run in reversed(received):
        rest = proofs.pop((level, place))
        for k in range(len(run)):
            proofs[level - 1, place * FANOUT + k] = [("".join(run[:k]), "".join(run[k + 1 :])), *rest]
    return [proofs[label] for label in sorted(proofs)]


def _numbered(spark: SparkSession, rows: DataFrame, tree: Column, order: list[str], digest: str) -> DataFrame:
    """Leaves (tree, at, size, digest, row): each row's place among those of its tree.

    Rows are dealt to ranges of the order and counted there, so that a large
    tree is spread over many tasks. Equal keys are told apart by their digest.
    """
    leaves = rows.select(tree.cast("string").alias("tree"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    keys = ["tree", *[f"row.{c}" for c in order], "digest"]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    placed = saved(spark, placed, "leaves")
    runs = placed.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree").alias("_tree"),
        F.col("_part").alias("_run"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    found = placed.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_run")))
    return found.select("tree", (F.col("_id") + F.col("_shift")).alias("at"), "size", "digest", "row")


def _climb(nodes: DataFrame) -> DataFrame:
    """The top of every block of ``nodes`` (tree, at, size, digest)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), table in task_rows(batches, ["tree", "block"]):
            size = table["size"][0].as_py()
            _, top = sweep_up(table["digest"].to_pylist(), levels_to_climb(size))
            left = -(-size // FANOUT**LEVELS)
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.string()), "at": [block], "size": [left], "digest": [top]})

    rows = nodes.select("tree", F.shiftright("at", BLOCK_BITS).alias("block"), "at", "size", "digest")
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
    return rows.mapInArrow(run, "tree string, at long, size long, digest string")


def _rounds(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of blocks of those, and so on to one node a tree."""
    rounds = [leaves]
    while len(rounds) == 1 or not rounds[-1].where(F.col("size") > 1).isEmpty():
        rounds.append(saved(spark, _climb(rounds[-1]), "nodes"))
    return rounds


def _proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of ``nodes`` from those of their blocks' tops (tree, at, tops, proof)."""
    has_rows = "row" in nodes.columns
    row_type = nodes.schema["row"].dataType if has_rows else StringType()
    schema = StructType.fromDDL(f"tree string, at long, tops array<string>, proof {PROOF}").add("row", row_type)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.string()
        for _, table in task_rows(batches, ["tree", "block"]):
            told, table = table.slice(0, 1).to_pylist()[0], table.slice(1)
            levels = levels_to_climb(table["size"][0].as_py())
            received, _ = sweep_up(table["digest"].to_pylist(), levels)
            proofs = sweep_down(received, levels, [(s["before"], s["after"]) for s in told["proof"]])
            for start in range(0, len(proofs), ROWS_OUT):
                some, part = proofs[start : start + ROWS_OUT], table.slice(start, ROWS_OUT).combine_chunks()
                ends = [0]
                for proof in some:
                    ends.append(ends[-1] + len(proof))
                steps = [pa.array([step[side] for proof in some for step in proof], texts) for side in (0, 1)]
                steps = pa.StructArray.from_arrays(steps, names=["before", "after"])
                columns = {name: part[name].combine_chunks() for name in ("tree", "at")}
                columns["tops"] = pa.array([told["tops"]] * len(some), pa.list_(texts))
                columns["proof"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
                columns["row"] = part["row"].combine_chunks()
                yield from pa.table(columns).to_batches()

    block = F.shiftright("at", BLOCK_BITS).alias("block")
    row = F.col("row") if has_rows else F.lit(None).cast(row_type).alias("row")
    none = [F.lit(None).cast("array<string>").alias("tops"), F.lit(None).cast(PROOF).alias("proof")]
    rows = nodes.select("tree", block, "at", "size", "digest", row, *none)
    told = above.select(
        "tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), F.lit(None).cast("long").alias("size"),
        F.lit(None).cast("string").alias("digest"), F.lit(None).cast(row_type).alias("row"), "tops", "proof",
    )
    rows = rows.unionByName(told).repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
    return rows.mapInArrow(run, schema)


def prove(spark: SparkSession, rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Every row with its group's top, the root over all groups, and the proof from one to the other.

    ``digest`` names the column with each row's SHA-256 in hex. Within a group
    leaves are sorted by ``order``, and groups by name, nulls first. Adds
    subroot, root and proof: for each level the digests before and after the
    node, end to end. Rows that share a key are sorted by digest; rows alike in
    all are interchangeable. A lone leaf is its group's top and a lone group's
    top is the root. An empty table gives no rows. Other columns of ``rows``
    are carried along, so leave out large ones.
    """
    lower = _rounds(spark, _numbered(spark, rows, F.col(group), order, digest))
    tops = lower[-1].select("tree", F.col("digest").alias("top"))
    upper = _rounds(spark, _numbered(spark, tops, F.lit(""), ["tree"], "top"))
    known = upper[-1].select("tree", "at", F.array("digest").alias("tops"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(upper[:-1]):
        known = _proofs(nodes, known)
    known = known.select(
        "row.tree", F.lit(0).cast("long").alias("at"), F.array("row.top", F.get("tops", F.lit(0))).alias("tops"), "proof"
    )
    for nodes in reversed(lower[:-1]):
        known = _proofs(nodes, known)
    ends = [F.get("tops", F.lit(k)).alias(name) for k, name in enumerate(("subroot", "root"))]
    return known.select("row.*", *ends, "proof")
