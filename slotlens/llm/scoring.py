"""Language-model scores of whole documents.

A document is the row of its words' subwords and an end. A small causal
self-attention model predicts each subword from those before it; its windows
overlap, so every subword is scored once and, but for a document's first ones,
with context. Frequent subwords are predicted outright, others by their group
and then within it, which costs little and still gives every subword its own
probability.

The model learns from all training documents. In each pass every task trains
the model on its own documents, and the mean of these models, weighted by
subwords, starts the next pass. Only that mean leaves the executors.

Word counts come from the whole corpus and no part of them has to fit in one
place. Documents are read in bundles, and each bundle numbers its own distinct
words; only these meet in the corpus-wide count, which goes back to the bundles
that hold the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slotlens.llm.storage import saved
from slotlens.llm.words import Ragged, WordIndex, end_to_end, slices, utf8

COMMON, GROUP = 64, 256  # subwords predicted outright, and in each group of the others
WIDTH = 16
WINDOW = 64
CONTEXT = 16
BATCH, SCORED, CHOSEN = 40, 16, 64  # windows learned from at a time, read at a time to score, and scored at a time
STEEPEST = 2.5  # largest component of a query or key, so that no attention weight overflows
FLOATS = {"f": (np.int32, 23, 127), "d": (np.int64, 52, 1023)}  # integers as wide, bits of the fraction, exponent of 1
RATES = (0.02, 0.003)  # learning rate of each pass
LEAST_STEPS = 900  # in a pass; fewer documents are gone through more often
TASK_PIECES = 1 << 22  # subwords that a task learns from before models are averaged
PART = 1 << 12
BUNDLE_WORDS = 1 << 20
FOLDS, HELD_OUT = 7, 2
END = b"\n"  # no word can be this
BUNDLES = (
    "bundle long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words binary, "
    "pieces binary, lengths binary, entries array<struct<word: long, times: long>>"
)
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class AttentionModel:
    """Parameters by name; see ``forward`` and ``choices``."""

    p: dict[str, np.ndarray]

    def log_probabilities(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target given what is before it in its window."""
        return choices(self.p, forward(self.p, before)[-1], target.reshape(-1))[0].reshape(target.shape)


def _with_one(rows: np.ndarray) -> np.ndarray:
    """The rows with a last column of ones, which carries a bias or a sum through a product."""
    out = np.ones((len(rows), rows.shape[1] + 1), rows.dtype)
    out[:, :-1] = rows
    return out


def lifted(rows: np.ndarray) -> np.ndarray:
    """The rows, whose last column meets a one in a product, so that the product is what ``powers`` takes."""
    _, fraction, zero = FLOATS[rows.dtype.char]
    out = rows * rows.dtype.type(1 << fraction)
    out[..., -1] += zero << fraction
    return out


def powers(z: np.ndarray) -> np.ndarray:
    """2 ** z where z is whole, and on straight lines between; z comes from a ``lifted`` product.

    A float holds a whole exponent followed by a fraction, so z becomes its own
    power when it is put there as an integer. That costs far less than exp, and
    any positive weights make exact probabilities.
    """
    return z.astype(FLOATS[z.dtype.char][0]).view(z.dtype)


def slopes(power: np.ndarray) -> np.ndarray:
    """How steep ``powers`` is where it gave ``power``: the whole power at or below it."""
    whole, fraction, _ = FLOATS[power.dtype.char]
    return (power.view(whole) & whole(-1 << fraction)).view(power.dtype)


def forward(p: dict[str, np.ndarray], before: np.ndarray) -> tuple[np.ndarray, ...]:
    """One causal self-attention layer over windows of subwords; all steps, the hidden state last.

    Steps have a row per place. Queries are fitted to the places themselves and
    draw from them, so keys and values need no products of their own. Attention
    weights stay as they are before they are divided by their sum, which divides
    what they draw instead.
    """
    count, length = before.shape
    x = p["kind"].take(before, axis=0)
    x += p["place"][:length]
    x = _with_one(np.clip(x, -STEEPEST, STEEPEST, out=x).reshape(-1, WIDTH))
    q = _with_one(x @ p["q"])
    np.clip(q, -STEEPEST, STEEPEST, out=q)
    q[:, -1] = 0
    keys = x.reshape(count, length, -1)
    seen = powers(lifted(q).reshape(keys.shape) @ keys.transpose(0, 2, 1))
    seen *= np.tri(length, dtype=seen.dtype)
    drawn = (seen @ keys).reshape(x.shape)
    total = drawn[:, -1:].copy()
    drawn /= total
    hidden = drawn @ p["o"]
    hidden += x[:, :-1]
    return x, q, seen, total, drawn, _with_one(np.tanh(hidden, out=hidden))


def choose(
    hidden: np.ndarray, at: np.ndarray, out: np.ndarray, ends: np.ndarray, learn: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of choosing ``at``, where rows up to ``ends[i]`` choose by ``out[i]``; gradients as in ``choices``."""
    odds, each = np.empty((len(hidden), out.shape[1]), hidden.dtype), np.arange(len(at))
    parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]
    high = lifted(out)
    for i, rows in parts:
        np.matmul(hidden[rows], high[i].T, out=odds[rows])
    _, fraction, zero = FLOATS[odds.dtype.char]
    # Far from both ends of what a float holds, so that neither sums nor shares leave it.
    odds = powers(np.clip(odds, zero * 5 // 8 << fraction, zero * 11 // 8 << fraction, out=odds))
    total, picked = odds @ np.ones(odds.shape[1], odds.dtype), odds[each, at]
    found, back, g = np.log(picked / total), hidden, out
    if learn:
        odds = slopes(odds)
        odds[each, at] *= 1 - total / picked
        share, back, g = 1 / total[:, None], np.empty_like(hidden), np.zeros_like(out)
        shared = hidden * share
        for i, rows in parts:
            np.matmul(odds[rows], out[i], out=back[rows])
            np.matmul(odds[rows].T, shared[rows], out=g[i])
        back *= share
    return found, back, g


def choices(
    p: dict[str, np.ndarray], hidden: np.ndarray, target: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Log probability of each target; to learn, also the gradients of their negative sum by hidden state and parameters."""
    group, member = np.divmod(target - COMMON, GROUP)
    first = np.where(group < 0, target, COMMON + group)
    found, back, g = choose(hidden, first, p["out"][None], np.array([len(first)]), learn)
    # Rows of a group lie together, so that each group is one product.
    rows = np.flatnonzero(group >= 0)
    rows = rows[np.argsort(group[rows].astype(np.uint16), kind="stable")]
    ends = np.cumsum(np.bincount(group[rows], minlength=len(p["rare"])))
    more, back_more, g_rare = choose(hidden[rows], member[rows], p["rare"], ends, learn)
    found[rows] += more
    if learn:
        back[rows] += back_more
    return found, back, {"out": g[0], "rare": g_rare}


def gradients(p: dict[str, np.ndarray], before: np.ndarray, target: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log probability over the ``used`` places."""
    x, q, seen, total, drawn, hidden = forward(p, before)
    used, windowed = np.flatnonzero(used), (*before.shape, -1)
    _, back, g = choices(p, hidden[used], target.reshape(-1)[used], learn=True)
    n = max(len(used), 1)
    for d in g.values():
        d /= n
    back /= n
    d_sum = np.zeros_like(hidden)
    d_sum[used] = back
    hidden *= hidden
    d_sum *= np.subtract(1, hidden, out=hidden)
    d_sum = d_sum[:, :-1]

    g["o"] = drawn.T @ d_sum
    d_drawn = d_sum @ p["o"].T
    d_drawn[:, -1] -= np.einsum("ij,ij->i", d_drawn, drawn)
    d_drawn /= total
    d_drawn, keys = d_drawn.reshape(windowed), x.reshape(windowed)
    d_fit = d_drawn @ keys.transpose(0, 2, 1)
    d_fit *= slopes(seen)
    d_q = (d_fit @ keys[..., :-1]).reshape(-1, WIDTH)
    g["q"] = x.T @ d_q
    d_x = d_fit.transpose(0, 2, 1) @ q.reshape(windowed)
    d_x += seen.transpose(0, 2, 1) @ d_drawn
    d_x = d_x.reshape(x.shape)[:, :-1] + d_sum
    d_x += d_q @ p["q"][:-1].T
    g["place"] = np.zeros_like(p["place"])
    g["place"][: before.shape[1]] = d_x.reshape(windowed).sum(axis=0)
    g["kind"] = np.zeros_like(p["kind"])
    order = np.argsort(before.astype(np.uint16 if len(p["kind"]) < 1 << 16 else before.dtype), axis=None, kind="stable")
    times = np.bincount(before.reshape(-1))
    kinds = np.flatnonzero(times)
    g["kind"][kinds] = np.add.reduceat(d_x.take(order, axis=0), (np.cumsum(times) - times)[kinds], axis=0)
    return g


def windows(sizes: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray]:
    """Where each window starts in the row of all documents, and which of its places are scored there.

    A document's windows start WINDOW - ``context`` apart. Each place is scored in
    the first window that holds it, so later windows skip their context.
    """
    step = WINDOW - context
    each = np.maximum(-(-(sizes - context) // step), 1)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    starts = np.repeat(np.cumsum(sizes) - sizes, each) + nth * step
    place = np.arange(WINDOW)
    scored = (place >= np.where(nth > 0, context, 0)[:, None]) & (place < (np.repeat(sizes, each) - nth * step)[:, None])
    return starts, scored


def kinds_before(kinds: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The kind before each place; ``start`` stands before a document."""
    before = np.concatenate([[start], kinds[:-1]])
    before[np.cumsum(sizes) - sizes] = start
    return before


def first_model(times: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters to start from: every kind is as likely as its count in ``times``, most frequent first, has it."""
    rng, groups = np.random.default_rng(0), max(-(-(len(times) - COMMON) // GROUP), 0)
    shapes = {"kind": (len(times) + 1, WIDTH), "place": (WINDOW, WIDTH)} | {name: (WIDTH + 1, WIDTH) for name in "qo"}
    shapes |= {"out": (COMMON + groups, WIDTH + 1), "rare": (groups, GROUP, WIDTH + 1)}
    p = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    held = np.full(COMMON + groups * GROUP, 1e-9)
    held[: len(times)] = times
    within = held[COMMON:].reshape(groups, GROUP)
    common = np.concatenate([held[:COMMON], within.sum(axis=1)])
    p["out"][:, -1] = np.log2(common / common.sum())
    p["rare"][..., -1] = np.log2(within / within.sum(axis=1, keepdims=True))
    return p


def by_name(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of parameters that lie in a row, named and shaped as in ``like``."""
    ends = np.cumsum([v.size for v in like.values()])
    return {name: x.reshape(v.shape) for (name, v), x in zip(like.items(), np.split(flat, ends[:-1]), strict=True)}


class Trainer:
    """Adam on windows of documents."""

    def __init__(self, p: dict[str, np.ndarray], rate: float) -> None:
        self.rate, self.steps, self.rng = rate, 0, np.random.default_rng(0)
        self.all = np.concatenate([v.reshape(-1) for v in p.values()])
        self.mean, self.square = np.zeros_like(self.all), np.zeros_like(self.all)
        self.p = by_name(self.all, p)

    def learn(self, kinds: np.ndarray, sizes: np.ndarray, times: int = 1) -> None:
        """Go ``times`` times through all documents, given as kinds in a row; every size is at least 1.

        Windows do not overlap here, so each subword is learned from once.
        """
        before, (starts, used) = kinds_before(kinds, sizes, len(self.p["kind"]) - 1), windows(sizes, 0)
        for _ in range(times):
            order = self.rng.permutation(len(starts))
            for first in range(0, len(order), BATCH):
                pick = order[first : first + BATCH]
                at = np.minimum(starts[pick, None] + np.arange(WINDOW), len(kinds) - 1)
                self.step(gradients(self.p, before[at], kinds[at], used[pick]))

    def step(self, g: dict[str, np.ndarray]) -> None:
        """Move against the gradients ``g``."""
        self.steps += 1
        rate, share = self.rate / (1 - 0.9**self.steps), 1 / np.sqrt(1 - 0.99**self.steps)
        d = np.concatenate([g[name].reshape(-1) for name in self.p])
        self.mean *= 0.9
        self.mean += 0.1 * d
        self.square *= 0.99
        d *= d
        d *= 0.01
        self.square += d
        np.sqrt(self.square, out=d)
        d *= share
        d += 1e-5
        np.divide(self.mean, d, out=d)
        d *= rate
        self.all -= d


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary)


def word_pieces(vocabulary: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words in a row and their number per word.

    END has an id of its own, the size of the vocabulary; a word that the
    vocabulary drops counts as one unknown subword.
    """
    pieces = _pieces(vocabulary)
    end, unknown = [pieces.GetPieceSize()], [pieces.unk_id()]
    encoded = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
    return end_to_end([end if w == END else x or unknown for x, w in zip(encoded, words, strict=True)])


def to_planes(ids: np.ndarray) -> bytes:
    """32-bit ids as their lowest bytes, then the next bytes and so on; the higher ones compress to little."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def bundle_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Documents as numbers of their bundle's own distinct words, each ended by END."""

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        index, held, total = WordIndex(1 << 62), [], 0

        def close() -> pa.RecordBatch:
            words = list(index.index)
            ids, sizes = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            outside = np.concatenate([h[1] for h in held])
            times = np.bincount(ids[np.repeat(~outside, sizes)], minlength=len(words))
            entries = pa.StructArray.from_arrays(
                [
                    pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)),
                    pa.array(times.astype(np.int64)),
                ],
                names=["word", "times"],
            )
            columns = [
                pa.array([number]),
                _one_list(pa.concat_arrays([h[0] for h in held])),
                _one_list(pa.array(outside)),
                _one_list(pa.array(sizes)),
                *[pa.array([to_planes(x)], pa.binary()) for x in (ids, *word_pieces(vocabulary, words))],
                _one_list(entries),
            ]
            return pa.RecordBatch.from_arrays(
                columns, names=["bundle", "doc_ids", "held_out", "sizes", "words", "pieces", "lengths", "entries"]
            )

        for batch in slices(batches):
            texts = [t.lower() for t in batch.column("text").to_pylist()]
            ids, counts, _, _ = index.ids(texts)
            end = index.index[END]
            ids = np.insert(ids, np.cumsum(counts), end)
            held.append((batch.column("doc_id"), np.array(batch.column("held_out").to_pylist(), bool), ids, counts + 1))
            total += len(ids)
            if total >= BUNDLE_WORDS:
                yield close()
                number, index, held, total = number + 1, WordIndex(1 << 62), [], 0
        if held:
            yield close()

    outside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    return docs.select("doc_id", outside.alias("held_out"), utf8()).mapInArrow(bundle, BUNDLES)


def bundle_pieces(row: dict[str, pa.Array], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of a bundle's documents, or of the ``used`` ones, in a row, and their number per document."""
    ids, sizes = from_planes(row["words"][0].as_py()), row["sizes"].flatten().to_numpy()
    if used is not None:
        ids, sizes = ids[np.repeat(used, sizes)], sizes[used]
    held = Ragged()
    held.append(from_planes(row["pieces"][0].as_py()), from_planes(row["lengths"][0].as_py()).astype(np.int64))
    pieces, lengths = held.gather(ids)
    return pieces, np.add.reduceat(lengths, np.cumsum(sizes) - sizes) if len(sizes) else sizes


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name).slice(row, 1) for name in batch.schema.names}


def training_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subwords of training documents and their number per document, small bundles together."""
    held, total = [], 0
    for row in _rows(batches):
        used = ~np.array(row["held_out"][0].as_py(), bool)
        held.append(bundle_pieces(row, used))
        total += len(held[-1][0])
        if total >= BUNDLE_WORDS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, total = [], 0
    if total:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def count_pieces(bundles: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` subwords occurs in the training documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(size, np.int64)
        for pieces, _ in training_pieces(batches):
            times += np.bincount(pieces, minlength=size)
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some])], names=["piece", "times"])

    found, times = bundles.mapInArrow(count, "piece long, times long"), np.zeros(size, np.int64)
    for r in found.groupBy("piece").agg(F.sum("times").alias("times")).collect():
        times[r["piece"]] = r["times"]
    return times


def learn_attention(bundles: DataFrame, kind_of: np.ndarray, times: np.ndarray) -> AttentionModel:
    """Train on all training documents; ``times`` has the count of each kind."""
    p, bundles = first_model(times), bundles.coalesce(int(times.sum()) // TASK_PIECES + 1)
    again = max(1, round(LEAST_STEPS * BATCH * WINDOW / times.sum()))
    for rate in RATES:
        p = _one_pass(bundles, kind_of, p, rate, min(again, LEAST_STEPS))
    return AttentionModel(p)


def _one_pass(bundles: DataFrame, kind_of: np.ndarray, p: dict[str, np.ndarray], rate: float, again: int) -> dict[str, np.ndarray]:
    """The mean of the models that the tasks make of ``p``, weighted by their subwords."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, weight = Trainer(p, rate), 0
        for pieces, sizes in training_pieces(batches):
            trainer.learn(kind_of[pieces], sizes, again)
            weight += len(pieces)
        if weight:
            parts = [trainer.all[i : i + PART].tobytes() for i in range(0, len(trainer.all), PART)]
            columns = [np.arange(len(parts)), np.full(len(parts), TaskContext.get().partitionId()), np.full(len(parts), weight)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(parts)], names=["part", "task", "weight", "numbers"])

    def mean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        weights: dict[int, int] = {}
        for batch in batches:
            for part, weight, numbers in zip(*(batch.column(c).to_pylist() for c in ("part", "weight", "numbers")), strict=True):
                total[part] = total.get(part, 0) + weight * np.frombuffer(numbers, np.float32).astype(float)
                weights[part] = weights.get(part, 0) + weight
        found = [(x / weights[part]).astype(np.float32).tobytes() for part, x in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(found, pa.binary())], names=["part", "numbers"])

    models = bundles.mapInArrow(train, "part long, task long, weight long, numbers binary")
    models = models.repartition("part").sortWithinPartitions("part", "task")
    found = sorted(models.mapInArrow(mean, "part long, numbers binary").collect())
    if not found:
        return p
    return by_name(np.frombuffer(b"".join(bytes(r["numbers"]) for r in found), np.float32), p)


def score_documents(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents whose crc32(doc_id) mod 7 is 2 are held out, all others are
    learned from. Tokens are lower-cased words and one end. ``base_score`` is
    the log10 probability under add-one word frequencies, ``score`` that of all
    subwords under the attention model. Null and empty texts hold just the end. Distinct words
    are told apart by a 64-bit hash.
    """
    bundles = saved(spark, bundle_documents(docs, vocabulary), "bundles")
    entries = bundles.select("bundle", F.posexplode("entries").alias("at", "entry")).select("bundle", "at", "entry.*")
    counts = entries.groupBy("word").agg(F.sum("times").alias("times"))
    counts = saved(spark, counts, "word-counts")
    seen = counts.agg(F.sum("times").alias("times"), F.sum((F.col("times") > 0).cast("long")).alias("types")).first()
    total, types = seen["times"] or 0, seen["types"] or 0
    size = _pieces(vocabulary).GetPieceSize() + 1
    learned = bundles.select("held_out", "sizes", "words", "pieces", "lengths")
    times = count_pieces(learned, size)
    # Kinds are subwords by falling count; those never seen are told apart by nothing and share the last kind evenly.
    order, n_seen = np.argsort(-times, kind="stable"), int((times > 0).sum())
    kind_of = np.full(size, n_seen, np.int64)
    kind_of[order[:n_seen]] = np.arange(n_seen)
    model = learn_attention(learned, kind_of, np.append(times[order[:n_seen]], 1))
    share = np.log(max(size - n_seen, 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in _rows(batches):
            times = one["times"].flatten().to_numpy()
            at, times = times >> 42, times & ((1 << 42) - 1)
            known = np.zeros(len(at), np.int64)
            known[at] = times
            ids = from_planes(one["words"][0].as_py())
            sizes = one["sizes"].flatten().to_numpy()
            owner, n = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
            base = np.log10((known + 1) / (total + types + 1))[ids]
            pieces, lengths = bundle_pieces(one)
            kinds = kind_of[pieces]
            ahead = score_kinds(model, kinds, lengths) - share * (kinds == n_seen)
            yield pa.RecordBatch.from_arrays(
                [
                    one["doc_ids"].flatten(),
                    one["held_out"].flatten(),
                    pa.array(sizes),
                    pa.array(np.bincount(owner, known[ids] > 0, n).astype(np.int64)),
                    pa.array(np.full(n, total)),
                    pa.array(np.bincount(owner, base, n)),
                    pa.array(np.bincount(np.repeat(np.arange(n), lengths), ahead, n) / np.log(10)),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    packed = F.shiftleft(F.col("at").cast("long"), 42) + F.col("times")
    back = entries.select("bundle", "at", "word").join(counts.select("word", "times"), "word")
    back = back.groupBy("bundle").agg(F.collect_list(packed).alias("times"))
    return bundles.drop("entries").join(back, "bundle").drop("bundle").mapInArrow(score, SCORES)


def score_kinds(model: AttentionModel, kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of every kind given those before it in its document."""
    out = np.zeros(len(kinds), np.float32)
    before, (starts, scored) = kinds_before(kinds, sizes, len(model.p["kind"]) - 1), windows(sizes)
    for first in range(0, len(starts), CHOSEN):
        places = starts[first : first + CHOSEN, None] + np.arange(WINDOW)
        used, at = scored[first : first + CHOSEN], np.minimum(places, len(kinds) - 1)
        hidden = [forward(model.p, before[at[i : i + SCORED]])[-1][used[i : i + SCORED].reshape(-1)] for i in range(0, len(at), SCORED)]
        places = places[used]
        out[places] = choices(model.p, np.concatenate(hidden), kinds[places])[0]
    return out
