"""Pack tokenised documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most ``capacity`` entries however large the corpus is. The driver solves
a configuration linear program over it: a configuration says how many pieces of
each length share one sequence. Multiplicative weights raise the price of
lengths that are covered late, a knapsack dynamic program finds the
configuration worth most at these prices, and the fractional answer is rounded
to whole sequences of exact lengths. Spark then deals every piece to its slot by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.llm.storage import saved
from slotlens.llm.words import bpe_coder, slices, utf8

CAPACITY = 4096
END_ID = 1
ROUNDS = 2000
GRAIN = 16
BUCKETS = 1024
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, last_rank long, each long, place long, first_sequence long"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids plus an end id, cut only where they exceed ``capacity``.

    Null and empty texts give one piece that holds the end id. Returns doc_id,
    piece (from 0), start (ids of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers). Repeated rows give
    repeated pieces; other columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe_coder(vocabulary)
        end = np.array([end_id], np.uint32)
        for batch in slices(batches):
            flat, sizes = coder(batch.column("text").to_pylist())
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), np.split(flat, np.cumsum(sizes)[:-1]), strict=True):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.astype("<u4"))))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", utf8()).mapInArrow(cut, PIECES)


def best_configuration(values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size 1..len(values) so that the sizes fit and their value is largest."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = best[room - 1 :: -1][: len(values)] + values[:room]
        last[room] = np.argmax(worth)
        best[room] = worth[last[room]]
    taken, room = np.zeros(len(values), np.int64), capacity
    while room > 0 and best[room] > 0:
        taken[last[room]] += 1
        room -= last[room] + 1
    return taken


def solve_configurations(demand: np.ndarray, rounds: int = ROUNDS, rate: float = 0.2) -> list[tuple[float, np.ndarray]]:
    """Fractional numbers of sequences per configuration that cover ``demand`` (by size 1..capacity).

    Each round takes the configuration that is worth most at the current prices
    as often as its scarcest size allows, then lowers the prices of what it covered.
    """
    wanted = demand > 0
    weight, covered = wanted.astype(float), np.zeros(len(demand))
    amounts: dict[bytes, float] = defaultdict(float)
    for _ in range(rounds if wanted.any() else 0):
        taken = best_configuration(np.divide(weight, demand, out=np.zeros(len(demand)), where=wanted), len(demand))
        often = (demand[taken > 0] / taken[taken > 0]).min()
        load = np.divide(taken * often, demand, out=np.zeros(len(demand)), where=wanted)
        amounts[taken.tobytes()] += often
        covered += load
        weight *= np.exp(-rate * load)
        weight /= weight.sum()
    scale = max(covered[wanted].min(), 1e-9) if wanted.any() else 1.0
    found = [(n / scale, np.frombuffer(key, np.int64)) for key, n in amounts.items()]
    return sorted(found, key=lambda x: -x[0])


def fill_sequences(counts: np.ndarray, capacity: int = CAPACITY, grain: int = GRAIN) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) that use every piece once.

    ``counts[n]`` is the number of pieces of length n. The program is solved
    over lengths in steps of ``grain``; rounding picks exact lengths within
    each step, fills what room is left with the longest pieces that fit, and
    repeats the same sequence until one of its lengths runs out. What the
    rounded configurations leave over is filled from the longest piece down.
    """
    left = counts.astype(np.int64).copy()
    lengths = np.arange(len(left))
    step = np.minimum(np.maximum((lengths + grain // 2) // grain, 1), capacity // grain)
    demand = np.bincount(step, left, capacity // grain + 1)[1:]
    plans: list[tuple[int, list[int]]] = []

    def longest(room: int) -> int:
        """The longest length still there that fits, or 0."""
        fits = np.flatnonzero(left[: room + 1])
        return int(fits[-1]) if len(fits) else 0

    def use(wish: list[int], most: int) -> int:
        """Fill one sequence by ``wish`` (steps, longest first), repeat it up to ``most`` times; how often it was."""
        chosen: list[int] = []
        room = capacity
        for size in wish:
            low, high = max((size - 1) * grain, 1), min((size + 1) * grain, room)
            at = np.flatnonzero((left[low : high + 1] > 0) & (step[low : high + 1] == size)) + low
            if len(at):
                pick = int(at[np.argmax(left[at])])
                chosen.append(pick)
                left[pick] -= 1
                room -= pick
        if not chosen and wish:
            return 0
        while room and (pick := longest(room)):
            chosen.append(pick)
            left[pick] -= 1
            room -= pick
        need = np.bincount(chosen)
        again = min([most - 1, *(int(left[n] // need[n]) for n in set(chosen))])
        left[: len(need)] -= again * need
        plans.append((again + 1, sorted(chosen, reverse=True)))
        return again + 1

    for amount, taken in solve_configurations(demand):
        wish = [int(s) + 1 for s in np.flatnonzero(taken)[::-1] for _ in range(taken[s])]
        most = int(amount)
        while most > 0 and (used := use(wish, most)):
            most -= used
    while left.any():
        use([], int(left.sum()))
    return plans


def slot_rows(plans: list[tuple[int, list[int]]]) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, by rank: one row per length and kind of sequence."""
    rows, used, sequence = [], defaultdict(int), 0
    for often, lengths in plans:
        place = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, used[length], used[length] + often * each, each, place, sequence))
            used[length] += often * each
            place += each * length
        sequence += often
    return rows


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place in that sequence, gapless from 0.

    ``pieces`` needs a long ``length`` from 1 to ``capacity``. Pieces of one
    length are ranked within hashed buckets and the buckets' counts added up,
    so a length shared by a third of all pieces is still ranked by many tasks.
    The slot table grows with ``capacity`` only, never with the number of
    pieces, which bounds what is broadcast. An empty table stays empty.
    """
    key = pieces.columns
    pieces = saved(spark, pieces.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS))), "pieces")
    counts = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = spark.createDataFrame(slot_rows(fill_sequences(histogram, capacity)), SLOTS).withColumnRenamed("length", "_length")
    within = Window.partitionBy("length", "_bucket").orderBy(*key)
    ranked = pieces.withColumn("_row", F.row_number().over(within) - 1).join(firsts.drop("_n"), ["length", "_bucket"])
    rank = F.col("_first") + F.col("_row")
    at = rank - F.col("first_rank")
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("_length")) & (rank >= F.col("first_rank")) & (rank < F.col("last_rank")),
    ).select(
        *key,
        (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("place") + at % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces; one row per piece."""
    return pack(spark, token_pieces(docs, vocabulary, capacity=capacity), capacity)
