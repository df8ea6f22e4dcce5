"""Topics of texts from their word counts: latent Dirichlet allocation, learned online.

Texts are dealt into lots. What earlier lots taught about the topics' words
tells how the words of the next lot's texts divide among the topics, and the
sums of these shares then correct it. Spark reads the lots and adds up the shares;
its tasks work on arrays of many texts at once, which takes a small part of the
time that one text after the other would. A model holds a number for each topic and hashed
word, so its size doesn't depend on the table's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the texts that are worked on together, a text's share of padding included.
CELLS = 1 << 16
#: A text's topics are settled once a step changes them by less than this many words on average.
SETTLED = 1e-3
#: Steps before the first that goes farther, and how many times as far one may go; with more, some texts end in another topic.
PLAIN_STEPS, FARTHEST = 10, 8
#: The later lots count for (OFFSET + number of the lot) ** -DECAY.
OFFSET, DECAY = 1024, 0.51


class TopicModel(NamedTuple):
    words: np.ndarray  # weight of each word (columns) in each topic (rows)
    prior: np.ndarray  # weight of each topic in a text without words


def digamma(x: np.ndarray) -> np.ndarray:
    y = x + 3
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z / 120) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 3
    return 1 / y + 0.5 / y**2 + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / x**2 + 1 / (x + 1)**2 + 1 / (x + 2)**2


def word_likelihoods(model: TopicModel) -> np.ndarray:
    """How likely each topic makes a word, relative to the topic that makes it likeliest."""
    logs = digamma(model.words) - digamma(model.words.sum(1, keepdims=True))
    return np.exp(logs - logs.max(0)).astype(np.float32)


def text_blocks(words: pa.Array, counts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length together: their rows, words and counts, a column for each text, padded with zero counts."""
    lengths = np.diff(words.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    words, counts = words.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.float32)
    order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    at = 0
    while at < len(order):
        longest = lengths[order[at]]
        rows = order[at:at + max(1, CELLS // longest)]
        place = np.arange(longest)[:, None]
        inside = place < lengths[rows]
        cells = np.where(inside, starts[rows] + place, 0)
        yield rows, words[cells], np.where(inside, counts[cells], np.float32(0))
        at += len(rows)


def _word_factors(topics: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts / (np.einsum("kt,kwt->wt", topics, likely) + np.float32(1e-30))


def text_topics(likely: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Words of each text (columns) that belong to each topic (rows), plus the prior.

    Each step divides the words anew by the shares found so far. Steps get shorter slowly, so after a
    few of them, two tell how far to go in their direction at once.
    """
    prior = prior.astype(np.float32)[:, None]
    least = SETTLED + 1e-6 * counts.sum(0)  # of very many words, smaller changes are rounding

    def step(now: np.ndarray) -> np.ndarray:
        topics = np.exp(digamma(now))
        return prior + topics * np.einsum("wt,kwt->kt", _word_factors(topics, likely, counts), likely)

    now = np.ones((len(prior), counts.shape[1]), np.float32)
    for _ in range(PLAIN_STEPS):
        now = step(now)
    found, open_ = np.empty_like(now), np.arange(counts.shape[1])
    while len(open_):
        for _ in range(2):
            once = step(now)
            first = once - now
            bend = step(once) - once - first
            far = np.clip(np.sqrt((first**2).sum(0) / ((bend**2).sum(0) + np.float32(1e-12))), 1, FARTHEST)
            now = step(np.maximum(now + 2 * far * first + far**2 * bend, prior))
        before, now = now, step(now)
        found[:, open_] = now
        going = np.abs(now - before).mean(0) > least[open_]
        if not going.all():
            open_, now, likely, counts = open_[going], now[:, going], likely[:, :, going], counts[:, going]
    return found


def _lot_sums(texts: DataFrame, model: TopicModel) -> np.ndarray:
    """Words of all texts that belong to each topic; the last column sums the logarithms of the texts' topic shares."""
    likelihoods, prior = word_likelihoods(model), model.prior
    size = likelihoods.shape[1]
    names = [f"t{k}" for k in range(len(prior))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(prior), size + 1))
        for batch in batches:
            for _, words, counts in text_blocks(batch.column(0), batch.column(1)):
                likely = np.take(likelihoods, words, 1)
                found = text_topics(likely, counts, prior)
                topics = np.exp(digamma(found))
                factors = _word_factors(topics, likely, counts)
                for k, share in enumerate(likely * topics[:, None] * factors):
                    sums[k, :size] += np.bincount(words.ravel(), share.ravel(), size)
                sums[:, size] += (digamma(found) - digamma(found.sum(0))).sum(1)
        used = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], ["word", *names])

    rows = texts.mapInArrow(add, ", ".join(["word long", *(f"{n} double" for n in names)]))
    total = rows.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((len(prior), size + 1))
    sums[:, total["word"].to_numpy()] = [total[n].to_numpy() for n in names]
    return sums


def _better_prior(prior: np.ndarray, mean_logs: np.ndarray, step: float) -> np.ndarray:
    """A Newton step towards the prior under which the texts' topic shares are likeliest."""
    slope = digamma(prior.sum()) - digamma(prior) + mean_logs
    bend = -trigamma(prior)
    shared = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
    moved = prior - step * (slope - shared) / bend
    return moved if (moved > 0).all() else prior


def learn_topics(texts: DataFrame, topics: int, size: int, seed: int) -> TopicModel:
    """Learn from every text once. Columns: lot int, words array<int> (different ones, below `size`), counts array<double>."""
    texts = texts.filter(F.size("words") > 0)
    lots = sorted(texts.groupBy("lot").count().collect())
    total = sum(n for _, n in lots)
    model = TopicModel(np.random.default_rng(seed).gamma(100, 1 / 100, (topics, size)), np.full(topics, 1 / topics))
    for number, (lot, n) in enumerate(lots, 1):
        sums = _lot_sums(texts.filter(F.col("lot") == lot).select("words", "counts"), model)
        step = (OFFSET + number) ** -DECAY
        model = TopicModel((1 - step) * model.words + step * (sums[:, :-1] * (total / n) + 1 / topics),
                           _better_prior(model.prior, sums[:, -1] / n, step))
    return model


def main_topic(model: TopicModel, words: Column, counts: Column) -> Column:
    """The likeliest topic of a text and its share; for a text without words the topic that is likeliest beforehand, with share 0."""
    likelihoods, prior = word_likelihoods(model), model.prior

    @F.arrow_udf("topic int, share double")
    def find(words: pa.Array, counts: pa.Array) -> pa.Array:
        topic, share = np.full(len(words), prior.argmax(), np.int32), np.zeros(len(words))
        for rows, ids, n in text_blocks(words, counts):
            found = text_topics(np.take(likelihoods, ids, 1), n, prior)
            topic[rows], share[rows] = found.argmax(0), found.max(0) / found.sum(0)
        return pa.StructArray.from_arrays([pa.array(topic), pa.array(share)], ["topic", "share"])

    return find(words, counts)
