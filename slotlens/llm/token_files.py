"""Token ids on disk as directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id,
level 1 the next chunk of those ids that need one, and so on. A bitmap per
level marks the ids that continue, and a directory holds the number of marks
before each 64-bit word, so the chunk of any token on the next level is found
by one addition and one population count. Any token can thus be read alone,
and no block has to be decoded first.

The file format is a Parquet table of segments. A segment holds whole documents
in ascending doc_id order; segments are ordered by (part, first). Spark's own
writer commits them, so retried tasks leave no half-written files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.llm.words import bpe_coder, slices, utf8

END_ID = 2
SEGMENT_TOKENS = 1 << 20
RUN = 1 << 15
CACHED_WORDS = 1_000_000
SLICE_BYTES = 8 << 20
SEGMENTS = (
    "part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "chunks array<binary>, marks array<binary>, ranks array<binary>"
)
ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("chunks", pa.list_(pa.binary())),
        ("marks", pa.list_(pa.binary())),
        ("ranks", pa.list_(pa.binary())),
    ]
)


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation marks and rank directory of each level."""
    chunks, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest) or not chunks:
        more = rest > 0xFF
        bits = np.packbits(np.pad(more, (0, -len(more) % 64)), bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.uint32)
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        marks.append(bits.tobytes())
        ranks.append(np.concatenate([[0], ones[:-1]]).astype("<u4").tobytes() if len(ones) else b"")
        rest = rest[more] >> 8
    return chunks, marks, ranks


def ids_at(chunks: list[bytes], marks: list[bytes], ranks: list[bytes], positions: np.ndarray) -> np.ndarray:
    """The ids at ``positions`` of a segment, in any order, read without decoding any others."""
    ids, at, who = np.zeros(len(positions), np.uint32), positions.astype(np.int64), np.arange(len(positions))
    for level, (chunk, mark, rank) in enumerate(zip(chunks, marks, ranks, strict=True)):
        if not len(at):
            break
        ids[who] |= np.frombuffer(chunk, np.uint8)[at].astype(np.uint32) << np.uint32(8 * level)
        word, bit = np.frombuffer(mark, "<u8")[at >> 6], (at & 63).astype(np.uint64)
        more = (word >> bit & np.uint64(1)).astype(bool)
        before = np.bitwise_count(word[more] & ((np.uint64(1) << bit[more]) - np.uint64(1)))
        at, who = np.frombuffer(rank, "<u4")[at[more] >> 6].astype(np.int64) + before, who[more]
    return ids


def token_segments(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Documents in ascending doc_id order as encoded segments of about SEGMENT_TOKENS tokens.

    Whole texts are dealt to ranges of doc_id and tokenised there, so tokens
    are never shuffled. Null and empty texts hold just the end id.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, first = bpe_coder(vocabulary, CACHED_WORDS), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        docs, arrays, held = [], [], 0

        def close() -> pa.RecordBatch:
            sizes = [len(a) for a in arrays]
            row = (part, first, held, docs, sizes, *encode_ids(np.concatenate(arrays)))
            return pa.RecordBatch.from_pylist([dict(zip(ARROW.names, row, strict=True))], schema=ARROW)

        for batch in slices(batches, size=SLICE_BYTES):
            flat, sizes = coder(batch.column("text").to_pylist())
            for doc, ids in zip(batch.column("doc_id").to_pylist(), np.split(flat, np.cumsum(sizes)[:-1]), strict=True):
                docs.append(doc)
                arrays.append(np.concatenate([ids, end]))
                held += len(ids) + 1
                if held >= SEGMENT_TOKENS:
                    yield close()
                    docs, arrays, first, held = [], [], first + held, 0
        if docs:
            yield close()

    ordered = docs.select("doc_id", utf8()).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(segments, SEGMENTS)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` and write them to ``path``, which must not exist yet."""
    token_segments(docs, vocabulary, end_id).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in the written files and a checksum of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = batch.slice(row, 1).to_pylist()[0]
                # Runs of places small enough for the processor's cache.
                runs = np.split(np.arange(s["n_tokens"]), np.arange(RUN, s["n_tokens"], RUN))
                ids = np.concatenate([ids_at(s["chunks"], s["marks"], s["ranks"], r) for r in runs]).astype("<u4")
                sizes = np.array(s["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                columns = [np.full(len(sizes), s["part"]), s["first"] + ends - sizes, s["doc_ids"], sizes, sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["part", "at", "doc_id", "n_tokens", "ids_crc32"]
                )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per write task, however long the texts are.
    parts = segments.groupBy(F.col("part").cast("long").alias("part")).agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    found = segments.mapInArrow(read, "part long, at long, doc_id long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
