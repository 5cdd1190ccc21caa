"""Merkle roots and proofs against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slotlens.llm.merkle import fold, prove, record_hash


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top, and for every leaf its siblings level by level, end to end."""
    proofs, nodes, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, k in enumerate(at):
            run = runs[k // 16]
            proofs[leaf] += "".join(run[: k % 16] + run[k % 16 + 1 :])
        nodes, at = [plain_hash("".join(run)) for run in runs], [k // 16 for k in at]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 17}, {None: 16, "": 1, "a": 4096, "b": 4097, "é": 300, "z": 2}, {f"s{i}": 1 for i in range(300)}])
def test_roots_and_proofs_equal_plain_trees(spark, sizes):
    rows = [(s, i, f"{s}{i}") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("leaf", F.sha2("leaf", 256))
    found = prove(spark, table.repartition(7), "source", ["doc_id"]).select(
        "source", "doc_id", "subroot", "root", fold("leaf", "proof").alias("folded"),
        F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "").alias("siblings"),
    ).collect()
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_hash(f"{s}{i}") for i in range(sizes[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    above = dict(zip(order, above, strict=True))
    expected = {(s, i, trees[s][0], root, root, trees[s][1][i] + above[s]) for s, i, _ in rows}
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_hash_of_a_record(spark):
    table = spark.createDataFrame([(7, "é:x", None), (None, "", "y")], "a long, b string, c string")
    found = [r[0] for r in table.select(record_hash("a", "b", "c")).collect()]
    assert found == [plain_hash("1:74:é:x-"), plain_hash("-0:1:y")]


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = [(1, "a", "x", 5), (1, "a", "x", 5), (None, "a", "y", 6), (2, None, "z", 7)]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, size int")
    found = prove(spark, table, "source", ["doc_id"])
    assert found.columns == ["doc_id", "source", "leaf", "size", "subroot", "root", "proof"]
    assert sorted((r["size"], r["subroot"]) for r in found.collect()) == [
        (5, plain_hash("yxx")), (5, plain_hash("yxx")), (6, plain_hash("yxx")), (7, "z")
    ]
    assert prove(spark, table.limit(0), "source", ["doc_id"]).count() == 0
