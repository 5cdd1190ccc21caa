"""Spelling variants against all pairs of words, and URL rules against plain counting."""

from __future__ import annotations

import random
from itertools import combinations

from slotlens.llm.spelling import group_spellings, near_words, word_counts
from slotlens.llm.urls import RULES, filter_urls, mine_rules


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(rng: random.Random) -> dict[str, int]:
    """Made-up words over few letters, with edits of them, lengths from 1 up."""
    words = {"".join(rng.choices("abé", k=rng.choice([1, 2, 3, 7, 7, 8, 9, 12]))) for _ in range(300)}
    for word in list(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]} - {""}
    words |= {"a" * 40, "a" * 41, "a" * 39 + "b"}
    return {word: rng.choice([2, 3, 30, 30, 400, 5000]) for word in sorted(words)}


def test_near_words_and_forms_equal_all_pairs(spark):
    counts = some_words(random.Random(1))
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    near = {w: set() for w in counts}
    for a, b in combinations(counts, 2):
        if is_near(a, b):
            near[a].add(b)
            near[b].add(a)
    found = [(r["word"], r["other"]) for r in near_words(table).collect()]
    assert len(found) == len({frozenset(p) for p in found}) == sum(map(len, near.values())) // 2
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    expected = {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert {r["word"]: tuple(r)[1:] for r in group_spellings(spark, table).collect()} == expected
    assert any(forms[f] for f in forms.values() if f)


def test_words_of_odd_texts(spark):
    rows = [("Straßen, STRAßEN und Émigrés",), ("Émigrés émigrés123émigrés",), (None,), ("",), ("a" * 50_000 + " " + "a" * 50_000,)]
    found = {r["word"]: r["n"] for r in word_counts(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {"straßen": 2, "Émigrés": 2, "émigrés": 2, "a" * 50_000: 2}
    assert group_spellings(spark, spark.createDataFrame([], "word string, n long")).count() == 0


def test_mined_rules_equal_plain_counts(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        items = sorted(rng.sample("abcdef", rng.randint(1, 4)))
        bad = {"a", "b"} <= set(items) or ("f" in items and rng.random() < 0.95)
        rows.append((items, "block" if bad else "allow"))
    found = mine_rules(spark, spark.createDataFrame(rows, "items array<string>, verdict string"), 0.02, 0.9).collect()
    expected = {}
    for size in range(1, 5):
        for some in combinations("abcdef", size):
            hits = [v for items, v in rows if set(some) <= set(items)]
            for verdict in ("allow", "block"):
                right = hits.count(verdict)
                if right >= 0.02 * 400 and right >= 0.9 * len(hits) and right / len(hits) > sum(v == verdict for _, v in rows) / 400:
                    expected[some, verdict] = (round(right / len(hits), 9), round(right / 400, 9))
    assert {(tuple(r["tokens"]), r["verdict"]): (round(r["confidence"], 9), round(r["support"], 9)) for r in found} == expected
    assert (("a", "b"), "block") in expected


def test_rules_and_odd_urls(spark):
    urls = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://b.example.com/de/1://c.org/fr/": ("b.example.com", "/de/1://c.org/fr/", "example.com/de/", "block"),
        "https://ÀB.org/fr/\nline": ("Àb.org", "/fr/\nline", "org/fr/", "allow"),
        "https://d.org?/fr/": ("d.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x", 1) for i, url in enumerate(urls)] + [(None, None, None, None), (0, next(iter(urls)), "x", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string, items int")
    found = filter_urls(spark, table, min_confidence=1.0, min_support=0.5).collect()
    assert len(found) == 12
    assert {r["page_id"]: tuple(r)[1:] for r in found if r["page_id"] is not None} == dict(enumerate(urls.values()))
    assert filter_urls(spark, table.limit(0)).count() == 0
    assert filter_urls(spark, table, rules={}).where("verdict = 'allow'").count() == 12


def test_mined_rules_judge_what_no_rule_decides(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        kind = rng.choice(["casino", "news"])
        zone = rng.choice(["net", "org", "com"])
        rows.append((i, f"http://{kind}{rng.randrange(99)}.{zone}/{kind}/{i}", kind))
    table = spark.createDataFrame(rows, "page_id long, url string, kind string")
    rules = {"net/casino/": "block", "net/news/": "allow"}
    found = {r["page_id"]: r["verdict"] for r in filter_urls(spark, table, rules).collect()}
    assert found == {i: "block" if kind == "casino" else "allow" for i, _, kind in rows}
    assert set(RULES.values()) == {"allow", "block"}
