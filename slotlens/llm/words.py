"""Whole texts as flat arrays of word or token ids, a few megabytes at a time.

A word is a run of characters other than ASCII white space. Texts repeat the
same words over and over, so anything that depends on one word only (its
tokens, its hash) is worked out once per distinct word and looked up after.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
MAX_CACHED_WORDS = 600_000
PARTS = 64
MARK = "\ue000"  # a private-use character
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def n_words(text: str | Column) -> Column:
    """Words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(text: str = "text") -> Column:
    """The text as bytes, null as empty, so that Python tasks skip decoding."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes, so memory follows bytes and not rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if batch.column(column).nbytes <= size:
            yield batch
            continue
        offsets = np.cumsum([len(x or "") for x in batch.column(column).to_pylist()])
        cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + size, size)))
        for a, b in zip([0, *cuts[cuts > 0]], [*cuts[cuts > 0], batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


class _Index(dict):
    """Numbers each new key in order of appearance."""

    def __init__(self, words: Iterable[tuple[bytes, int]] = ()) -> None:
        super().__init__(words)
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self)
        self.fresh.append(word)
        return at


class WordIndex:
    """Dense ids of distinct words.

    Most distinct words occur once. When more than ``limit`` are held, those
    used most stay, at most half of the limit, and are numbered anew.
    """

    def __init__(self, limit: int = MAX_CACHED_WORDS) -> None:
        self.limit = limit
        self.index = _Index()
        self.uses = np.zeros(0, np.int64)

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray | None]:
        """Word ids of all texts in a row, words per text, words first seen now.

        The last value is None, or the former ids of the words that stayed, in
        the order of their new ids; whatever is held per word has to follow.
        """
        stayed = self._shrink() if len(self.index) > self.limit else None
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        # Only the distinct words of these texts are looked up one by one.
        coded = split.flatten().dictionary_encode()
        distinct, ids = coded.dictionary.view(pa.binary()).to_pylist(), coded.indices.to_numpy()
        if b"" in distinct:  # what stands before leading and after trailing white space is no word
            empty = distinct.index(b"")
            solid = ids != empty
            counts = np.diff(np.concatenate([[0], np.cumsum(solid)])[np.cumsum(counts)], prepend=0)
            ids = ids[solid] - (ids[solid] > empty)
            del distinct[empty]
        ids = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[ids]
        fresh, self.index.fresh = self.index.fresh, []
        now = np.bincount(ids, minlength=len(self.index))
        now[: len(self.uses)] += self.uses
        self.uses = now
        return ids, counts, fresh, stayed

    def _shrink(self) -> np.ndarray:
        least = max(2, np.partition(self.uses, -(self.limit // 2))[-(self.limit // 2)] + 1)
        stayed = np.flatnonzero(self.uses >= least)
        words = list(self.index)
        self.index = _Index((words[i], at) for at, i in enumerate(stayed.tolist()))
        self.uses = self.uses[stayed] // 2
        return stayed


class Ragged:
    """Variable-length arrays of ids, one per word, gathered for whole texts at once."""

    def __init__(self) -> None:
        self.flat = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def keep(self, words: np.ndarray | None) -> None:
        """Hold only the arrays of ``words``, in that order; None keeps all."""
        if words is not None:
            self.flat, self.sizes = self.gather(words)
            self.starts = np.cumsum(self.sizes) - self.sizes

    def append(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        """Add new words: their arrays end to end, and the length of each."""
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat])

    def gather(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of ``ids`` end to end, and the length of each."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], sizes


def end_to_end(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and the length of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


class TokenCoder:
    """Token ids of whole texts, encoding each distinct word once.

    Right for every tokenizer that never joins characters across white space.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], lower_case: bool = False, limit: int = MAX_CACHED_WORDS
    ) -> None:
        self.encode = encode
        self.lower_case = lower_case
        self.words = WordIndex(limit)
        self.tokens = Ragged()

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the number of ids of each text."""
        if self.lower_case:
            # The names of special tokens, which hold "<|", do depend on case.
            texts = [t if b"<|" in t else t.lower() for t in texts]
        ids, counts, fresh, stayed = self.words.ids(texts)
        self.tokens.keep(stayed)
        if fresh:
            self.tokens.append(*self.encode([w.decode("utf-8", "replace") for w in fresh]))
        flat, sizes = self.tokens.gather(ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return flat, np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def bpe_coder(path: str, limit: int = MAX_CACHED_WORDS) -> TokenCoder:
    """One coder per Python worker for a vocabulary file of the tokenizers library that lower-cases.

    A higher ``limit`` of cached words saves time and costs about 200 bytes a word.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    mark = np.array(tokenizer.encode(MARK, add_special_tokens=False).ids, np.uint32)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(MARK in w for w in words):
            return end_to_end([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
        # One long text costs much less than its words do one by one; a mark after each tells them apart.
        texts = [f" {MARK} ".join([*words[i : i + 1000], ""]) for i in range(0, len(words), 1000)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        at = np.ones(len(ids) - len(mark) + 1, bool)
        for k, part in enumerate(mark):
            at &= ids[k : k + len(at)] == part
        ends, keep = np.flatnonzero(at), np.ones(len(ids), bool)
        keep[(ends[:, None] + np.arange(len(mark))).reshape(-1)] = False
        return ids[keep], np.diff(ends, prepend=-len(mark)) - len(mark)

    return TokenCoder(encode, lower_case=True, limit=limit)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in runs of about CHUNK_BYTES characters; null becomes empty."""
    run, held = [], 0
    for text in texts:
        run.append(text or "")
        held += len(run[-1])
        if held >= CHUNK_BYTES:
            yield run
            run, held = [], 0
    if run:
        yield run


def first_per_group(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each group, the same ones every run: those whose hashed key is lowest.

    They are first sought in PARTS parts of each group, so that a hot group
    does not meet in one task.
    """
    order = F.xxhash64(key)
    for parts in ([group, F.pmod(order, F.lit(PARTS))], [group]):
        rank = F.row_number().over(Window.partitionBy(*parts).orderBy(order, key))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= most)
    return rows
