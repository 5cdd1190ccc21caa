"""Small made-up texts and tables for the training-data operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er ing and on sh ly the", "de": "sch ung keit ein der ich ü ver", "fr": "eau eux tion que é ou ment la"}


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sentence(rng: random.Random, lang: str, n: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def odd_docs() -> list[tuple]:
    """Null, empty, blank, tiny, very long and repeated texts; null labels; a repeated row."""
    rng = random.Random(5)
    long = sentence(rng, "en", 30_000)
    rows = [
        (1, None, "en", "a", None),
        (2, "", "de", None, 0),
        (3, " \n\t", None, "a", 3),
        (4, "12 34 !!", "en", "b", 8),
        (5, long, "en", "b", len(long)),
        (6, "same words here again and again " * 20, "en", "b", None),
        (7, "same words here again and again " * 20, None, "c", None),
        (8, "same words here again and again " * 20, "fr", "c", None),
        (8, "same words here again and again " * 20, "fr", "c", None),
    ]
    for i in range(9, 60):
        lang = rng.choice(sorted(SYLLABLES))
        text = sentence(rng, lang, rng.randint(5, 200))
        rows.append((i, text, lang, rng.choice("abc"), len(text)))
    return rows
