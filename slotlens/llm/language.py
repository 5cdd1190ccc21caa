"""Language identification with a string kernel.

Two texts are alike when they share many character n-grams of one to three
letters (a blended spectrum), each counted as present or absent. A few landmark
texts span the kernel space (Nyström), and one ridge regression per language
separates it from the rest. Presence is linear in the n-grams, so landmarks and
regressions fold into one matrix, and a batch of texts is scored by one matrix
product of its n-gram presence with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.words import first_per_group, text_slices

FEATURES = 1 << 14
LANDMARKS = 256
PER_LANGUAGE = 400
SAMPLE_ROWS = 2000
RIDGE = 1e-2
ROWS = 64
UNKNOWN = "und"
FOLDS, HELD_OUT = 5, 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram by language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def ngram_presence(texts: list[str]) -> np.ndarray:
    """A row per text, 1 for every hashed n-gram of 1 to 3 characters in the whole text.

    A text without letters has no n-grams.
    """
    seen = np.zeros((len(texts), FEATURES), np.uint8)
    codes = np.frombuffer("  ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    row = np.repeat(np.arange(len(texts)) * FEATURES, np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
    # Two spaces between texts keep n-grams from spanning them; a gram belongs to the row it ends in.
    gram, has = np.zeros(len(letters), np.uint32), np.zeros(len(letters), bool)
    for n in range(3):
        end = len(letters) - n
        gram = gram[:end] * np.uint32(0x01000193) + letters[n:] + np.uint32(n + 1)
        has = has[:end] | (letters[n:] > 0)
        at = (gram * np.uint32(0x9E3779B1)) >> np.uint32(18)
        seen.reshape(-1)[(row[n:] + at)[has]] = 1
    return seen


def _normal(seen: np.ndarray) -> np.ndarray:
    size = seen.sum(axis=1, dtype=np.float32)
    return seen.astype(np.float32) / np.sqrt(np.maximum(size, 1))[:, None]


def fit_languages(seen: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on n-gram presence and the language of each row; without rows every text stays unknown."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    rows = _normal(seen)
    marks = rows[np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (rows @ marks.T) @ root
    target = np.array([[x == name for name in names] for x in languages], float)
    # Every language weighs the same, however many rows it has.
    weight = (1 / target.sum(axis=0))[target.argmax(axis=1)][:, None]
    left = features.T @ (weight * features) + RIDGE * len(names) / len(rows) * np.eye(features.shape[1])
    beta = np.linalg.solve(left, features.T @ (weight * target))
    return LanguageModel(names, (marks.T @ (root @ beta)).astype(np.float32))


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from rows with a language whose crc32(key) mod 5 is not 0.

    A classifier needs few rows: up to PER_LANGUAGE per language and
    SAMPLE_ROWS in all, shared evenly over languages. Only these rows' packed
    n-gram presence (2 KB each) reaches the driver.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & ~held_out("key"))
    chosen = first_per_group(rows, "lang", "key", PER_LANGUAGE).orderBy("_rank", "lang", "key").limit(SAMPLE_ROWS)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(ngram_presence([t or ""])[0]).tobytes() for t in texts])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), "key").select("key", "lang", packed("text").alias("seen")).collect()
    found.sort(key=lambda r: (r["key"], r["lang"]))
    seen = np.array([np.unpackbits(np.frombuffer(r["seen"], np.uint8)) for r in found]).reshape(-1, FEATURES)
    some = seen.any(axis=1)
    return fit_languages(seen[some], [r["lang"] for r, s in zip(found, some, strict=True) if s])


def held_out(key: str) -> Column:
    """Rows kept for measuring accuracy; a null key is none of them."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def language_of(model: LanguageModel) -> Callable[[str | Column], Column]:
    """A column function: text to struct(lang_pred, score).

    The score is the winning regression's value within 0 to 1. Texts that are
    null, empty or without letters are ``und`` with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = [], []
            for texts in text_slices(batch):
                for at in range(0, len(texts), ROWS):
                    seen = ngram_presence(texts[at : at + ROWS])
                    values = _normal(seen) @ model.weights
                    known = seen.any(axis=1) & bool(model.languages)
                    top = values.argmax(axis=1) if model.languages else np.zeros(len(seen), int)
                    best.append(np.where(known, top, len(names) - 1))
                    score.append(np.where(known, values.max(axis=1, initial=0).clip(0, 1), 0))
            yield pd.DataFrame(
                {
                    "lang_pred": names[np.concatenate(best or [np.empty(0, int)])],
                    "score": np.concatenate(score or [np.empty(0)]).astype(float),
                }
            )

    return predict


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, learned from the table itself."""
    found = language_of(learn_languages(docs))("text").alias("_found")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found).select("doc_id", "held_out", "_found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents with any letter, with their columns as they were; a language never learned is taken for a learned one."""
    return docs.where(language_of(learn_languages(docs))("text")["lang_pred"] != UNKNOWN)
