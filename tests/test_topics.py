"""Topics of word counts: how words are divided, and what learning counts."""

import numpy as np
import pyarrow as pa

from trama.operators import topics


def test_words_of_a_text_are_divided_until_nothing_moves():
    rng = np.random.default_rng(5)
    model = topics.TopicModel(rng.gamma(0.3, 20, (4, 50)) + 0.25, np.full(4, 0.25))
    texts = [sorted(rng.choice(50, n, replace=False).tolist()) for n in (1, 3, 0, 20, 7, 40)]
    counts = [[float(1 + w % 3) for w in text] for text in texts]
    likelihoods, seen = topics.word_likelihoods(model), []
    for rows, words, n in topics.text_blocks(pa.array(texts), pa.array(counts)):
        found = topics.text_topics(likelihoods[:, words], n, model.prior)
        for row, shares in zip(rows, found.T, strict=True):
            seen.append(int(row))
            assert abs(shares.sum() - 1 - sum(counts[row])) < 1e-3
            weight = np.exp(topics.digamma(shares.astype(float)))[:, None] * likelihoods[:, texts[row]]
            again = model.prior + (weight / weight.sum(0) * counts[row]).sum(1)
            assert np.abs(again - shares).mean() < 2e-3
    assert sorted(seen) == [0, 1, 3, 4, 5]  # the text without words has nothing to divide


def test_learning_counts_every_word_of_every_text_once(spark):
    rows = [(i % 4, [i % 7, 7 + i % 5], [2.0, 1.0]) for i in range(200)] + [(0, [], [])]
    texts = spark.createDataFrame(rows, "lot int, words array<int>, counts array<double>")
    model = topics.learn_topics(texts, 3, 16, seed=1)
    total = np.random.default_rng(1).gamma(100, 1 / 100, (3, 16)).sum()
    for lot in range(1, 5):
        step = (topics.OFFSET + lot) ** -topics.DECAY
        total = (1 - step) * total + step * (200 * 3 + 16)
    assert abs(model.words.sum() - total) < 0.01


def test_topics_are_learned_from_one_reading_of_the_posts(spark, small_dir, monkeypatch):
    from trama.plans import posts_models
    given = []
    sums = topics._lot_sums
    monkeypatch.setattr(topics, "_lot_sums", lambda texts, model: given.append(texts.count()) or sums(texts, model))
    got = posts_models.posts_topic_clusters(spark, small_dir, topics=3, iterations=5)
    assert len(given) == 5 and sum(given) == got.filter("peso > 0").count()
