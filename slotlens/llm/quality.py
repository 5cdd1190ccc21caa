"""Quality rules from how well public tokenizers cope with a text.

Vocabularies trained on ordinary text need few tokens for ordinary text. Junk,
wrong encodings and machine output break into many short pieces or raw bytes,
and endless repetition uses few different tokens. The usual range of each
measure depends on the language, so every language (or script, where no
language is given) has its own band, set by all its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.minhash import ODD, mix
from slotlens.llm.storage import saved
from slotlens.llm.words import Ragged, WordIndex, bpe_coder, end_to_end, slices, utf8

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
SPREADS = 3.0
# The least distance of a band's edges from its median, as (below, above).
# Negative numbers are shares of the median. None leaves a side open.
LEAST_ROOM = {
    "piece_chars": (-0.4, None),
    "word_chars_per_token": (-0.4, None),
    "byte_share": (None, 0.15),
    "sign_share": (None, 0.16),
    "evenness": (0.4, None),
}
# First code point of each range and the script written there; between them, none.
SCRIPTS = {
    0x0041: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0590: "hebrew", 0x0600: "arabic", 0x0900: "indic",
    0x0E00: "thai", 0x1100: "hangul", 0x1200: "other", 0x3040: "kana", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul",
    0xD800: "other",
}
MEASURES = (
    "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, piece_chars double, word_chars_per_token double, byte_share double, sign_share double, evenness double"
)


class Fertility:
    """Per text: characters per token in two vocabularies, shares of raw bytes and of signs, and token evenness."""

    def __init__(self, pieces: str, words: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.GetPieceSize())])
        names = [self.model.IdToPiece(i) for i in range(self.model.GetPieceSize())]
        self.is_sign = np.array([not any(c.isalnum() for c in x) for x in names]) & ~self.is_byte
        self.encode_words = bpe_coder(words).encode
        self.index, self.pieces, self.sizes = WordIndex(), Ragged(), np.empty(0, np.int64)

    def __call__(self, texts: list[bytes], chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Word ids in a row, words per text, and the measures; empty texts measure 0."""
        ids, counts, fresh, stayed = self.index.ids(texts)
        self.pieces.keep(stayed)
        if stayed is not None:
            self.sizes = self.sizes[stayed]
        if fresh:
            strings = [w.decode("utf-8", "replace") for w in fresh]
            self.pieces.append(*end_to_end(self.model.encode(strings, num_threads=1)))
            self.sizes = np.concatenate([self.sizes, self.encode_words(strings)[1]])
        tokens, lengths = self.pieces.gather(ids)
        n, word = len(texts), np.repeat(np.arange(len(texts)), counts)
        owner = np.repeat(word, lengths)
        total = np.bincount(owner, minlength=n)
        runs = np.sort(owner << 20 | tokens)
        first = np.flatnonzero(np.diff(runs, prepend=-1))
        times = np.diff(first, append=len(runs))
        entropy = np.log2(np.maximum(total, 1)) - np.bincount(
            runs[first] >> 20, times * np.log2(times), n
        ) / np.maximum(total, 1)

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return np.divide(part, whole, out=np.zeros(n), where=whole > 0)

        return ids, counts, {
            "piece_chars": share(chars, total),
            "word_chars_per_token": share(chars, np.bincount(word, self.sizes[ids], n)),
            "byte_share": share(np.bincount(owner, self.is_byte[tokens], n), total),
            "sign_share": share(np.bincount(owner, self.is_sign[tokens], n), total),
            "evenness": np.where(total > 1, share(entropy, np.log2(np.maximum(total, 1))), 1.0),
        }


def repeated_words(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of WINDOW_WORDS words found twice or more in it."""
    owner, size = np.repeat(np.arange(len(counts)), counts), max(len(ids) - WINDOW_WORDS + 1, 0)
    hashed, keys = mix(ids.astype(np.uint64) + ODD), owner[:size].astype(np.uint64) * ODD
    for k in range(WINDOW_WORDS):
        keys = (keys ^ hashed[k : k + size]) * ODD
        keys ^= keys >> np.uint64(29)
    inside = np.flatnonzero(owner[:size] == owner[WINDOW_WORDS - 1 :][:size])
    order = inside[np.argsort(keys[inside], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edges = np.bincount(again, minlength=len(ids) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(ids) + 1)
    return np.bincount(owner, np.cumsum(edges)[: len(ids)] > 0, len(counts)).astype(np.int64)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(SPACE)]
    return len(lines) - len(set(lines))


def main_script(text: str) -> str:
    """The script of most letters, ``none`` without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes[((codes | 32) - 97 < 26) | (codes >= 0xC0)]
    if not len(codes):
        return "none"
    at = np.searchsorted(list(SCRIPTS), codes, "right") - 1
    return list(SCRIPTS.values())[np.bincount(at).argmax()]


@lru_cache(maxsize=1)
def _fertility(pieces: str, words: str) -> Fertility:
    return Fertility(pieces, words)


def measure_texts(docs: DataFrame, pieces: str, words: str) -> DataFrame:
    """Counts and tokenizer measures of every whole text; null counts as empty."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = _fertility(pieces, words)
        for batch in slices(batches):
            given, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            solid = [t.translate(None, SPACE) for t in texts]
            # Continuation bytes of UTF-8 are no characters of their own.
            chars = np.array([len(t) - np.count_nonzero(np.frombuffer(t, np.uint8) >> 6 == 2) for t in solid], np.int64)
            ids, counts, found = fertility(texts, chars)
            columns = {
                "doc_id": batch.column("doc_id"),
                "language": pa.array(
                    [x or main_script(t.decode("utf-8", "replace")) for x, t in zip(given, texts, strict=True)], pa.string()
                ),
                "n_words": counts,
                "word_chars": chars,
                "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in solid], np.int64),
                "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
                "n_repeat_words": repeated_words(ids, counts),
                **found,
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "lang", utf8()).mapInArrow(measure, MEASURES)


def judge_quality(spark: SparkSession, docs: DataFrame, pieces: str, words: str) -> DataFrame:
    """Per document: its counts, base_failed, the tokenizer measures and kept.

    A text fails the base rules with fewer than 20 words or when over 30 % of
    its words lie in repeated 8-word windows. It also goes when a measure lies
    outside its group's band: beyond the quartiles by SPREADS times their
    distance and beyond LEAST_ROOM from the median, so a corpus full of copies
    of one text does not narrow the band. Groups are languages, or scripts
    where the language is null. Only texts that pass the base rules set bands.
    """
    found = saved(spark, measure_texts(docs, pieces, words), "measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in LEAST_ROOM]
    bands = found.where(~F.col("base_failed")).groupBy("language").agg(*quartiles)
    inside = F.lit(True)
    for measure, (below, above) in LEAST_ROOM.items():
        low, middle, high = (F.col(f"_{measure}")[k] for k in range(3))
        spread = SPREADS * (high - low)
        if below is not None:
            room = F.lit(below) if below > 0 else -below * middle
            inside &= F.col(measure) >= F.least(low - spread, middle - room)
        if above is not None:
            inside &= F.col(measure) <= F.greatest(high + spread, middle + F.lit(above))
    judged = found.join(bands, "language", "left")
    return judged.select(*found.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
