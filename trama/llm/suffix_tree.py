"""Score texts with a probabilistic suffix tree and with word frequencies.

The tree predicts the next byte of a text from the longest context that is one
of its states. A context becomes a state if it is frequent enough and if what
follows it diverges from what follows its longest shorter state; distributions
are smoothed by those of that state. Contexts must hold a fixed share of all
places, which bounds the tree whatever the size of the corpus.

Texts are read as their words, A-Z as a-z, with one space between and a line
feed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import LOWER_VALUES, SpanHashes, Words, find_words, signed, stored, text_slices

DEPTH = 5
#: A state has at least this share of all places and this many nats of evidence.
LEAST_SHARE, LEAST_EVIDENCE = 1e-5, 10.0
#: Weight of the shorter state's distribution, in places.
SMOOTHING = 5.0
#: Words of at least this share are counted in the tasks, at most 1 / share of them.
COMMON_WORD = 1e-5
END = 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Counts are merged within a task once so many are held.
HELD = 2_000_000


def contexts(data: np.ndarray, bounds: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each place: its byte and the DEPTH before it, as one number; and where each text's places begin and end.

    Before the start of a text stand line feeds.
    """
    size = words.ends - words.starts
    per_row = np.bincount(words.row, weights=size + 1, minlength=len(bounds) - 1).astype(np.int64)
    rows = DEPTH + np.maximum(per_row, 1)  # a text without words is its end alone
    row_start = np.cumsum(rows) - rows
    used = np.cumsum(size + 1) - size - 1
    first = np.cumsum(per_row) - per_row
    start = row_start[words.row] + DEPTH + used - first[words.row]
    text = np.full(int(rows.sum()), END, np.uint64)
    compact = np.cumsum(size) - size
    text[np.arange(int(size.sum())) + np.repeat(start - compact, size)] = LOWER[data[words.inside]]
    follows = np.flatnonzero(words.row[1:] == words.row[:-1])
    text[(start + size)[follows]] = 32
    keys = text.copy()
    for k in range(1, DEPTH + 1):
        keys[k:] |= text[:-k] << np.uint64(8 * k)
    real = np.ones(len(text), bool)
    real[(row_start[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[real], np.concatenate([[0], np.cumsum(rows - DEPTH)])


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words (by hash; the end of a text is word 0) and contexts with their next byte, each task for itself."""
    held: dict[bool, list] = {True: [], False: []}

    def rows(is_word: bool) -> pa.RecordBatch:
        keys, counts = summed(held[is_word])
        held[is_word] = []
        return pa.record_batch([pa.array(np.full(len(keys), is_word)), pa.array(signed(keys)), pa.array(counts)],
                               ["is_word", "key", "n"])

    for batch in batches:
        for _, data, bounds in text_slices(batch):
            words = find_words(data, bounds)
            keys = SpanHashes(data, LOWER_VALUES).of(words.starts, words.ends)
            ends = np.zeros(len(bounds) - 1, np.uint64)
            for is_word, keys in ((True, np.concatenate([keys, ends])), (False, contexts(data, bounds, words)[0])):
                found = np.unique(keys, return_counts=True)
                held[is_word].append(found)
                if sum(len(k) for k, _ in held[is_word]) > HELD:
                    held[is_word] = [summed(held[is_word])]
                    if len(held[is_word][0][0]) > HELD // 2:
                        yield rows(is_word)
    for is_word, parts in held.items():
        if parts:
            yield rows(is_word)


class SuffixTree:
    """States and smoothed log10 probabilities as sorted arrays, one pair for each depth."""

    def __init__(self) -> None:
        self.states: list[tuple[np.ndarray, np.ndarray]] = []  # contexts, log10 of the weight of shorter ones
        self.next: list[tuple[np.ndarray, np.ndarray]] = []  # contexts with next byte, log10 probability

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Of the last byte of each key after the bytes before it, by its longest state."""
        out = np.zeros(len(keys))
        rest = np.arange(len(keys))
        for depth in range(len(self.states) - 1, -1, -1):
            key = keys[rest] & np.uint64((1 << 8 * (depth + 1)) - 1)
            known, value = lookup(*self.next[depth], key)
            out[rest[known]] += value[known]
            state, weight = lookup(*self.states[depth], key >> np.uint64(8))
            out[rest[state & ~known]] += weight[state & ~known]
            rest = rest[~known]
        out[rest] -= np.log10(256)
        return out


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys there are, and their values."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def build_tree(counts: DataFrame) -> SuffixTree:
    """Retain states depth by depth. counts: key and n of contexts with next byte.

    Spark sums the counts of each depth and drops rare contexts; what is left
    is bounded by LEAST_SHARE.
    """
    places = counts.agg(F.sum("n")).first()[0] or 0
    tree = SuffixTree()
    for depth in range(DEPTH + 1):
        key = F.col("key").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        sums = counts.groupBy(key.alias("key")).agg(F.sum("n").alias("n"))
        frequent = (sums.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("total"))
                    .where(F.col("total") >= max(2, places * LEAST_SHARE)))
        rows = sums.join(frequent, F.shiftright("key", 8) == F.col("context")).select("key", "n", "total").toArrow().sort_by("key")
        keys, n, total = (rows[c].to_numpy() for c in ("key", "n", "total"))
        keys = keys.astype(np.uint64)
        shorter = tree.log10(keys)
        context = keys >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(keys)])
        evidence = n * (np.log(n / total) - shorter * np.log(10))
        kept = np.add.reduceat(evidence, first) >= LEAST_EVIDENCE if len(first) else np.zeros(0, bool)
        value = np.log10((n + SMOOTHING * 10**shorter) / (total + SMOOTHING))
        every = np.repeat(kept, np.diff(np.append(first, len(keys))))
        tree.states.append((context[first][kept], np.log10(SMOOTHING / (total[first][kept] + SMOOTHING))))
        tree.next.append((keys[every], value[every]))
    return tree


SCORED = ("doc_id long, doc long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
          "rare array<long>")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that aren't held out and score all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. A token is a word or the end of a text. base_score adds log10 of
    (c + 1) / (N + V + 1) over the tokens: c is a token's count in training, N
    that of all and V the number of different ones. score is the tree's log10
    probability. A null text is empty: its end is all there is. Repeated rows
    are learned as often as they occur. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), held_out.alias("held_out"), "text")
    counts = stored(rows.where("not held_out").select("text").mapInArrow(count, "is_word boolean, key long, n long")
                    .groupBy("is_word", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("is_word").select("key", "n")
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= max(1, tokens * COMMON_WORD)).toArrow()
    # Bounded by LEAST_SHARE and COMMON_WORD.
    order = np.argsort(common["key"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((
        build_tree(counts.where("not is_word")), common["key"].to_numpy().view(np.uint64)[order], common["n"].to_numpy()[order]))
    scale = float(np.log10(tokens + different + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known_words, word_counts = shared.value
        for batch in batches:
            for part, data, bounds in text_slices(batch):
                texts = len(part)
                found = find_words(data, bounds)
                keys = np.concatenate([SpanHashes(data, LOWER_VALUES).of(found.starts, found.ends), np.zeros(texts, np.uint64)])
                row = np.concatenate([found.row, np.arange(texts)])
                known, n = lookup(known_words, word_counts, keys)
                base = np.bincount(row[known], np.log10(n[known] + 1) - scale, texts)
                places, ends = contexts(data, bounds, found)
                distinct, which = np.unique(places, return_inverse=True)
                sums = np.concatenate([[0], np.cumsum(tree.log10(distinct)[which])])
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(row[rare], kind="stable")]
                offsets = np.searchsorted(row[rare], np.arange(texts + 1)).astype(np.int32)
                yield pa.record_batch([
                    part["doc_id"], part["doc"], part["held_out"], pa.array(np.bincount(row, minlength=texts)),
                    pa.array(np.bincount(row[known], minlength=texts)), pa.array(base), pa.array(sums[ends[1:]] - sums[ends[:-1]]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(keys[rare])))],
                    ["doc_id", "doc", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored(rows.mapInArrow(run, SCORED), "scores")
    # Words that are not common are joined with their counts; repeated rows bring theirs repeatedly.
    rare = (scored.select("doc", F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy("doc").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - scale).alias("rest"))
            .join(scored.groupBy("doc").agg(F.count("*").alias("copies")), "doc")
            .select("doc", (F.col("more") / F.col("copies")).cast("long").alias("more"),
                    (F.col("rest") / F.col("copies")).alias("rest")))
    return scored.join(rare, "doc", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")
