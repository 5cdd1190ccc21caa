"""Operators over documents against plain Python on small rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotlens.llm import language, minhash, mixing, packing, quality, scoring, token_files, toxicity
from slotlens.llm.storage import fresh_path
from slotlens.llm.words import vocabulary_file
from tests.llm.helpers import DOCS, odd_docs, sentence, words

WORD_BPE, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def rows():
    return odd_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clashing name")).withColumn("row", F.lit(1))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(text, end):
    tokenizer = Tokenizer.from_file(vocabulary_file(WORD_BPE))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_mix_meets_every_target(spark, docs, rows):
    found = mixing.mix_report(spark, docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    sizes, largest = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words(text))
        largest[source] = max(largest[source], len(words(text)))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, total, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    source_of, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in found:
        assert r["target"] == pytest.approx(target[source_of[r["doc_id"]]])
        assert r["taken"] <= 3 * r["size"] and len(r["moments"]) * r["size"] == r["taken"]
        assert all(0 <= m <= 1 for m in r["moments"]) and sorted(r["moments"]) == r["moments"]
        taken[source_of[r["doc_id"]]] += r["taken"]
    for s in names:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1


def test_schedule_moment_inverts_running_demand(spark):
    for schedule in mixing.SCHEDULES:
        shares = np.linspace(0, 1, 21)
        df = spark.createDataFrame([(float(s),) for s in shares], "s double")
        moments = [r[0] for r in df.orderBy("s").select(mixing.moment(schedule, F.col("s"))).collect()]
        fine = np.linspace(0, 1, 20_001)
        weight = np.interp(fine, np.linspace(0, 1, len(schedule)), schedule)
        running = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
        assert np.allclose(np.interp(moments, fine, running / running[-1]), shares, atol=1e-3)


def test_mixed_documents_repeat_whole_rows(spark, docs):
    mixed, plan = mixing.mixed_documents(spark, docs), mixing.plan_mix(spark, docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.select(F.sum(F.size("moments"))).first()[0]


def test_packing_is_gapless_and_tight(spark, docs, rows):
    found = packing.pack_documents(spark, docs, vocabulary_file(WORD_BPE)).collect()
    expected = Counter()
    for doc, text, *_ in rows:
        ids = encoded(text, packing.END_ID)
        for start in range(0, len(ids), 4096):
            part = ids[start : start + 4096]
            expected[doc, start // 4096, start, len(part), checksum(part)] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= math.ceil(sum(r["length"] for r in found) / 4096) + 1


def test_knapsack_finds_the_best_configuration():
    rng = np.random.default_rng(1)
    values = rng.random(6)

    def best(room):
        return max((values[s - 1] + best(room - s) for s in range(1, min(room, 6) + 1)), default=0)

    taken = packing.best_configuration(values, 12)
    assert taken @ np.arange(1, 7) <= 12 and taken @ values == pytest.approx(best(12))


def test_token_files_round_trip(spark, docs, rows):
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(docs, vocabulary_file(WORD_BPE), path)
    found = token_files.read_documents(spark, path).orderBy("start").collect()
    start = 0
    for r, (doc, text, *_) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = encoded(text, token_files.END_ID)
        assert tuple(r) == (doc, start, len(ids), checksum(ids))
        start += len(ids)


def test_any_token_is_read_alone():
    ids = np.random.default_rng(2).integers(0, 2**32, 5000, dtype=np.uint32) >> np.arange(5000, dtype=np.uint32) % 32
    at = np.random.default_rng(3).permutation(5000)[:700]
    assert (token_files.ids_at(*token_files.encode_ids(ids), at) == ids[at]).all()


def shingle_counts(text):
    w = words(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w))))


def weighted_jaccard(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_near_duplicates_equal_all_pairs(spark, rows):
    rng, near = random.Random(7), []
    base = sentence(rng, "en", 150).split()
    for i in range(100, 140):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.random()}"
        near.append((i, " ".join(copy), "en", "a", None))
    table = rows + near
    found = {r["doc_id"]: r for r in minhash.near_duplicates(spark, spark.createDataFrame(table, DOCS)).collect()}
    counts = {r[0]: shingle_counts(r[1]) for r in table}
    label = {d: d for d in counts}
    links = [
        (a, b) for a in counts for b in counts if a < b and counts[a] and counts[b] and weighted_jaccard(counts[a], counts[b]) >= 0.8
    ]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert {d: r["class_id"] for d, r in found.items()} == label
    assert all(r["kept"] == (d == label[d]) for d, r in found.items())
    kept = minhash.keep_one_of_each(spark, spark.createDataFrame(table, DOCS)).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(set(label.values()))


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(29)
    texts = [sentence(rng, "en", 40) for _ in range(4)]
    rows = [(i, t, "en", "a", None) for i, t in zip([None, None, 7, 7, None], [*texts, texts[0]], strict=True)]
    kept = minhash.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_signatures_estimate_weighted_jaccard():
    texts = ["a b c d e f g h " * 9 + "tail of the first one", "a b c d e f g h " * 5 + "another end here for it"]
    found = minhash.signatures(*minhash.shingles([t.encode() for t in texts]), 2, slots=8000)
    expected = weighted_jaccard(*map(shingle_counts, texts))
    assert (found[0] == found[1]).mean() == pytest.approx(expected, abs=0.03)


def test_quality_counts(spark, docs, rows):
    judged = quality.judge_quality(spark, docs, vocabulary_file(PIECES), vocabulary_file(WORD_BPE)).collect()
    text_of = {r[0]: r[1] or "" for r in rows}
    for r in judged:
        w, text = words(text_of[r["doc_id"]]), text_of[r["doc_id"]]
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        counts = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r["base_failed"] and r["kept"])


def test_quality_rejects_text_full_of_signs(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, "en", 80), "en", "a", None) for i in range(60)]
    # Deliberately corrupted, made up for this test.
    rows.append((99, " ".join(w + "###%%%" for w in sentence(rng, "en", 80).split()), "en", "a", None))
    judged = quality.judge_quality(
        spark, spark.createDataFrame(rows, DOCS), vocabulary_file(PIECES), vocabulary_file(WORD_BPE)
    )
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [99]


def test_language_on_held_out_rows(spark, docs, rows):
    rng = random.Random(13)
    more = [(i, sentence(rng, lang, 40), lang, "a", None) for i in range(1000, 1200) for lang in [rng.choice(["en", "de", "fr"])]]
    found = language.identify_languages(spark.createDataFrame(rows + more, DOCS)).collect()
    lang_of = {r[0]: r[2] for r in more}
    held = [r for r in found if r["held_out"] and r["doc_id"] in lang_of]
    assert len(held) > 20 and sum(r["lang_pred"] == lang_of[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.keep_known_languages(docs).columns == docs.columns


def test_toxicity_on_rows_not_learned_from(spark):
    rng = random.Random(17)
    rows, labels = [], []
    for i in range(400):
        text, toxic = sentence(rng, "en", 60), i % 4 == 0
        if toxic:  # made-up abuse for this test
            text += f" you {rng.choice(['idiot', 'moron', 'scum', 'clown'])}, {rng.choice(['worthless', 'trash'])}."
        rows.append((i, text, "en", "a", None))
        if i % 2 == 0 or i % 3:
            labels.append((i, int(toxic)))
    rows.append((1000, None, None, None, None))
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark, docs, known).collect()
    assert {r["doc_id"] for r in found if r["toxic"]} == {i for i in range(0, 400, 4)}
    assert toxicity.score_toxicity(spark, docs, known.where("toxic = 0")).where("toxic").isEmpty()


def test_kinds_of_abuse_are_learned(spark):
    rng = random.Random(23)
    abuse = {"en": ["blorp", "zant", "quell"], "de": ["gr\u00fcmpf", "knarz", "wutzel"]}  # made-up abuse for this test
    rows = []
    for i in range(600):
        lang = rng.choice(["en", "de"])
        rows.append((i, " ".join([sentence(rng, lang, 40), *(rng.sample(abuse[lang], 2) if i % 5 == 0 else [])]), lang, "a", None))
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 == 0)) for r in rows if r[0] % 3], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(spark, spark.createDataFrame(rows, DOCS), labels).collect()}
    assert {i for i, r in found.items() if r["toxic"]} == set(range(0, 600, 5))
    kinds = {lang: set() for lang in abuse}
    for i, _, lang, *_ in rows[::15]:  # not learned from
        kinds[lang] |= {g for g in toxicity.GROUPS if found[i][g] >= 0.5}
    assert kinds["en"] and kinds["de"] and not kinds["en"] & kinds["de"]


def test_chain_equals_plain_models_in_a_row():
    rng = np.random.default_rng(3)
    x = (rng.random((200, 6)) < 0.3).astype(float)
    first, last = x[:, 0], np.maximum(x[:, 0], x[:, 1])

    def fitted(columns, y):  # plain gradient descent on the same penalised loss
        beta, ridge = np.zeros(columns.shape[1]), np.r_[np.full(columns.shape[1] - 1, 0.1), 1e-3]
        for _ in range(60_000):
            beta += 0.02 * (columns.T @ (y - 1 / (1 + np.exp(-columns @ beta))) - ridge * beta)
        return beta

    one, fold = np.ones(len(x)), np.arange(len(x)) % toxicity.FOLDS
    plain, outside = np.column_stack([x, one]), np.zeros(len(x))
    for k in range(toxicity.FOLDS):
        outside[fold == k] = 1 / (1 + np.exp(-plain[fold == k] @ fitted(plain[fold != k], first[fold != k])))
    chain = toxicity.fit_chain(x, {"first": first, "last": last}, list("abcdef"))
    assert chain.weights[0] == pytest.approx(fitted(plain, first), abs=0.01)
    assert chain.weights[1] == pytest.approx(fitted(np.column_stack([x, outside, one]), last), abs=0.01)


def test_scores_follow_word_counts(spark, docs, rows):
    found = scoring.score_documents(spark, docs, vocabulary_file(PIECES)).collect()
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows}
    tokens = [(r[0], [*words(r[1]), "\n"]) for r in rows]
    count = Counter(w for d, t in tokens if not held[d] for w in t)
    total, base, score = sum(count.values()), 0.0, 0.0
    expected = {d: (held[d], len(t), sum(count[w] > 0 for w in t), total) for d, t in tokens}
    tokens = dict(tokens)
    for r in found:
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == expected[r["doc_id"]]
        plain = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens[r["doc_id"]])
        assert r["base_score"] == pytest.approx(plain)
        base, score = base + r["base_score"] * r["held_out"], score + r["score"] * r["held_out"]
    assert base < score < 0


def test_attention_gradients():
    rng = np.random.default_rng(0)
    k = scoring.COMMON + scoring.GROUP + 9
    p = {n: rng.normal(0, 0.3, v.shape) for n, v in scoring.first_model(np.ones(k)).items()}
    before, target = rng.integers(0, k, (2, 2, scoring.WINDOW))
    used = rng.random(before.shape) < 0.7
    gradient = scoring.gradients(p, before, target, used.astype(float))

    def loss(name, at, by):
        moved = p | {name: p[name].copy()}
        moved[name][at] += by
        return -(scoring.AttentionModel(moved).log_probabilities(before, target) * used).sum() / used.sum()

    for name, g in gradient.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        assert g[at] == pytest.approx((loss(name, at, 1e-5) - loss(name, at, -1e-5)) / 2e-5, rel=1e-4)


def test_subword_probabilities_add_up_to_one():
    k = scoring.COMMON + 2 * scoring.GROUP - 7
    model = scoring.AttentionModel(scoring.first_model(np.arange(k, 0, -1)))
    before = np.tile(np.array([k, 3, 200, 500]), (k, 1))
    found = np.exp(model.log_probabilities(before, np.tile(np.arange(k)[:, None], 4)).astype(float))
    assert found.sum(axis=0) == pytest.approx(np.ones(4), abs=1e-3)


def test_powers_of_two_and_their_slopes():
    z = np.array([-30, -1.5, 0, 0.25, 3, 3.75])
    power = scoring.powers(scoring.lifted(z[:, None].copy())[:, 0])
    assert power == pytest.approx(np.interp(z, np.arange(-30, 5), 2.0 ** np.arange(-30, 5)))
    assert scoring.slopes(power) == pytest.approx(2 ** np.floor(z))


def test_subwords_stay_scored_when_weights_are_large():
    k = scoring.COMMON + scoring.GROUP
    p = scoring.first_model(np.ones(k))
    model = scoring.AttentionModel(p | {"out": p["out"] * 100, "rare": p["rare"] * 100})
    assert np.isfinite(model.log_probabilities(np.arange(k).reshape(-1, 4), np.arange(k).reshape(-1, 4))).all()


def test_scores_learn_from_every_training_document(spark):
    rng = random.Random(23)
    ids = [r[0] for r in spark.range(1500).where("crc32(string(id)) % 7 != 2").orderBy(F.xxhash64("id").desc()).collect()]
    # A few documents, the last in any order by hashed id, are of another kind: each word follows from the one before it.
    rows = [(i, "alpha beta gamma delta " * 100, "de", "b", None) for i in ids[:4]]
    rows += [(i, sentence(rng, "en", 8), "en", "a", None) for i in ids[4:]]
    found = scoring.score_documents(spark, spark.createDataFrame(rows, DOCS), vocabulary_file(PIECES)).collect()
    assert all(r["score"] > 0.5 * r["base_score"] for r in found if r["doc_id"] in ids[:4])


def test_every_place_is_scored_once():
    sizes = np.array([1, 16, 63, 64, 65, 112, 113, 500])
    starts, scored = scoring.windows(sizes)
    places = (starts[:, None] + np.arange(scoring.WINDOW))[scored]
    assert sorted(places) == list(range(sizes.sum()))


def test_every_place_is_learned_from_in_one_window():
    sizes = np.array([1, 16, 63, 64, 65, 112, 113, 500])
    starts, used = scoring.windows(sizes, 0)
    assert sorted((starts[:, None] + np.arange(scoring.WINDOW))[used]) == list(range(sizes.sum()))
    assert len(starts) == sum(-(-n // scoring.WINDOW) for n in sizes)


def test_empty_table(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    words_file, pieces_file = vocabulary_file(WORD_BPE), vocabulary_file(PIECES)
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(none, words_file, path)
    for found in (
        mixing.mix_report(spark, none),
        mixing.mixed_documents(spark, none),
        packing.pack_documents(spark, none, words_file),
        token_files.read_documents(spark, path),
        minhash.near_duplicates(spark, none),
        minhash.keep_one_of_each(spark, none),
        quality.judge_quality(spark, none, pieces_file, words_file),
        language.identify_languages(none),
        toxicity.score_toxicity(spark, none, labels),
        scoring.score_documents(spark, none, pieces_file),
    ):
        assert found.count() == 0
