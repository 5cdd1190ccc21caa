"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

BagMinHash: every shingle owns Poisson processes over weight levels 0-1, 1-2,
2-4, 4-8... A point has a time, a place on the weight axis and a signature
slot; a document sees the points that lie below its own count of the shingle,
and each slot keeps the earliest. Two documents agree in a slot with
probability equal to their weighted Jaccard similarity. Levels above a count
are never visited, and points are drawn only up to the time by which all slots
are likely filled, later for the few documents where one is not.

Signatures are cut into bands. Documents that share a band form a loose family,
and within a family all pairs are compared exactly by their shingle counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.components import block_pairs, components, task_rows
from slotlens.llm.storage import saved
from slotlens.llm.words import slices, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 32, 6  # at similarity 0.8 one pair in 17,000 shares no band
SLOTS = BANDS * BAND_SLOTS
BLOCK_ROWS = 512
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: the text's number, the shingle's hash, and how often it occurs there.

    A text of one to four words has one shingle of all its words; a text
    without words has none.
    """
    short = [b""] * (SHINGLE_WORDS - 1)
    split = [w + short[len(w) - 1 :] if 0 < len(w) < SHINGLE_WORDS else w for w in (t.split() for t in texts)]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    total = int(counts.sum())
    words = np.fromiter((h for w in split for h in map(xxhash.xxh3_64_intdigest, w)), np.uint64, total)
    owner = np.repeat(np.arange(len(texts)), counts)
    size = max(total - SHINGLE_WORDS + 1, 0)
    hashes = np.zeros(size, np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = (hashes ^ words[k : k + size]) * ODD + np.uint64(k)
        hashes ^= hashes >> np.uint64(29)
    inside = owner[:size] == owner[SHINGLE_WORDS - 1 :][:size]
    hashes, owner = mix(hashes[inside]), owner[:size][inside]
    _, first, times = np.unique(mix(hashes + owner.astype(np.uint64) * ODD), return_index=True, return_counts=True)
    order = np.argsort(first)
    return owner[first[order]], hashes[first[order]], times[order]


def signatures(owner: np.ndarray, hashes: np.ndarray, times: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """The earliest visible time per text and slot; infinite for texts without shingles."""
    found = np.full((texts, slots), np.inf)
    weight = np.bincount(owner, times, texts)
    until = np.divide(slots * (np.log(slots) + 7), weight, out=np.zeros(texts), where=weight > 0)
    open_ = weight > 0
    while open_.any():
        here = open_[owner]
        own, shingle, count = owner[here], hashes[here], times[here]
        level = 0
        while len(own):
            _visit(found, own, shingle, count, level, until)
            higher = count > 1 << level
            own, shingle, count, level = own[higher], shingle[higher], count[higher], level + 1
        open_ &= np.isinf(found).any(axis=1)
        until[open_] *= 2
    return found


def _visit(found: np.ndarray, own: np.ndarray, shingle: np.ndarray, count: np.ndarray, level: int, until: np.ndarray) -> None:
    """Go through the points of one weight level in order of time."""
    low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
    seed, slots = mix(mix(shingle) + np.uint64(level)), found.shape[1]
    time, limit, flat = np.zeros(len(own)), until[own], found.reshape(-1)
    while len(own):
        seed = seed + ODD
        draw = mix(seed)
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / width
        soon = time < limit
        if not soon.all():
            own, seed, time, limit, count, draw = (x[soon] for x in (own, seed, time, limit, count, draw))
        draw = mix(draw ^ ODD)
        at = own * slots + (draw >> np.uint64(32)).astype(np.int64) % slots
        if level:
            seen = low + (draw & np.uint64(0xFFFFFFFF)).astype(float) * (width * 2.0**-32) < count
            np.minimum.at(flat, at[seen], time[seen])
        else:
            np.minimum.at(flat, at, time)


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One hash per band, different bands never alike."""
    bits = np.ascontiguousarray(found).view(np.uint64).reshape(len(found), BANDS, BAND_SLOTS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(BAND_SLOTS):
        out = mix((out ^ bits[:, :, k]) * ODD + np.uint64(k))
    return out.view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """id, copy (a digest of the words, null without words) and the hash of each band."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = signatures(*shingles(texts), len(texts))
            some = np.isfinite(found[:, 0])
            copies = [xxhash.xxh3_128_digest(b" ".join(t.split())) if s else None for t, s in zip(texts, some, strict=True)]
            bands = pa.array(band_hashes(found).reshape(-1))
            offsets = pa.array(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(copies, pa.binary()), pa.ListArray.from_arrays(offsets, bands)],
                names=["id", "copy", "bands"],
            )

    return docs.select(F.col("doc_id").alias("id"), utf8()).mapInArrow(sign, "id long, copy binary, bands array<long>")


def linked(texts: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """For each text the first text that it reaches over pairs of at least ``similarity``."""
    owner, hashes, times = shingles(texts)
    # The k-th occurrence of a shingle is an element of its own, which turns counts into sets.
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    element, owner = mix(np.repeat(hashes, times) + nth.astype(np.uint64) * ODD), np.repeat(owner, times)
    weight = np.bincount(owner, minlength=len(texts)).astype(float)
    _, column, shared = np.unique(element, return_inverse=True, return_counts=True)
    common = shared[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    owner, both = owner[common], np.zeros((len(texts), len(texts)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 1 << 13
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(texts), min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    link = (both >= similarity * (weight[:, None] + weight - both) - 1e-9) & (both > 0)
    label = np.arange(len(texts))
    while True:
        least = np.minimum(label, np.where(link, label, len(texts)).min(axis=1, initial=len(texts)))
        if (least == label).all():
            return label
        label = least


def near_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the documents of each family as all its similar pairs do."""
    tasks = block_pairs(families, ["family"], "node", BLOCK_ROWS)
    texts = docs.select("doc_id", utf8())
    # Sent by key at every size: a plan that broadcasts small families says nothing about large ones.
    rows = texts.join(tasks.hint("merge"), F.col("doc_id") == F.col("node")).select("family", "_low", "_high", "node", "text")
    rows = rows.repartition("family", "_low", "_high").sortWithinPartitions("family", "_low", "_high", "node")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, task in task_rows(batches, ["family", "_low", "_high"]):
            first = linked(task.column("text").to_pylist())
            apart = np.flatnonzero(first != np.arange(len(first)))
            ids = task.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[first[apart]])], names=["a", "b"])

    return rows.mapInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: doc_id, class_id and kept.

    Documents are linked when the weighted Jaccard similarity of their 5-word
    shingle counts is 0.8 or more; a class is all that links connect, named by
    its smallest doc_id, which is the one kept. Texts with the same words are
    one text from the start. Null and empty texts are classes of their own.
    """
    signed = saved(spark, sign_documents(docs), "signatures")
    worded = signed.where(F.col("copy").isNotNull())
    first = saved(spark, worded.groupBy("copy").agg(F.min("id").alias("first")), "copies")
    texts = signed.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    bands = texts.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(spark, shared.select("band", "b"), "bands")
    families = components(spark, bands.join(shared.hint("merge"), "band").select(F.col("id").alias("a"), "b"))
    families = families.withColumnRenamed("component", "family")
    classes = components(spark, near_links(docs, families)).withColumnRenamed("node", "first")
    found = signed.join(first, "copy", "left").join(classes, "first", "left")
    found = found.select(F.col("id").alias("doc_id"), F.coalesce("component", "first", "id").alias("class_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each class, with its columns as they were.

    Rows are told apart by a number of their own, as a doc_id may be null or
    stand for several texts. They are written with it, so that it stays the same.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = saved(spark, docs.select(F.monotonically_increasing_id().alias("_id"), row), "numbered")
    found = near_duplicates(spark, rows.select(F.col("_id").alias("doc_id"), "row.text"))
    kept = found.where("kept").select(F.col("doc_id").alias("_id"))
    return rows.join(kept, "_id").select("row.*")
