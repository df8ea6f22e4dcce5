"""Components against a comparison of all pairs, and the signatures against their promises."""

import random

import numpy as np
import pytest

from trama.llm import super_minhash as S


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    n = min(len(words), 3)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))


def near_copies(draw):
    rows = []
    for base in range(30):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([1, 2, 4, 20, 60, 200]))]
        for _ in range(draw.randrange(1, 12)):
            copy = [("x" + w if draw.random() < draw.choice([0, 0.02, 0.05]) else w) for w in words]
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("part", [4000, 5])
def test_components_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(S, "PART_TEXTS", part)
    rows = near_copies(random.Random(3))
    rows += [(1000 + i, t) for i, t in enumerate([None, "", " \n", "One", "one", "ONE two", "one\ttwo", "É", "é", "a b c d"])]
    got = S.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "'x' AS keys"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "A b c"), (None, "alone"), (None, None)]
    got = sorted(map(repr, map(tuple, S.near_duplicates(spark.createDataFrame(rows, schema)).collect())))
    assert got == sorted(map(repr, [(None, 1, 3), (5, 1, 3), (5, 1, 3), (3, 1, 3), (None, 1, None), (None, 0, None)]))
    assert S.near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_a_pair_at_the_threshold_shares_a_band():
    draw = np.random.default_rng(1)
    for both, each in ((17, 1), (85, 7), (340, 30)):  # 85 % of what the two hold together, or just above
        pairs = 1500
        shared = draw.integers(0, 2**63, (pairs, both), np.uint64)
        texts = np.stack([np.concatenate([shared, draw.integers(0, 2**63, (pairs, n), np.uint64)], 1) for n in (each,)] * 2, 1)
        texts[:, 1, both:] = draw.integers(0, 2**63, (pairs, each), np.uint64)
        found = S.signatures(texts.ravel(), np.arange(2 * pairs + 1) * (both + each)).reshape(pairs, 2, S.POSITIONS)
        same = found[:, 0] == found[:, 1]
        assert abs(same.mean() - both / (both + 2 * each)) < 0.005  # an unbiased estimate
        bands = same[:, :S.ROWS * S.BANDS].reshape(pairs, S.ROWS, S.BANDS).all(1)
        assert bands.any(1).all()


def test_long_texts_stop_early(monkeypatch):
    steps = []
    monkeypatch.setattr(S.np, "bincount", lambda *a, f=np.bincount, **k: steps.append(1) or f(*a, **k))
    S.signatures(np.random.default_rng(2).integers(0, 2**63, 20_000, np.uint64), np.array([0, 20_000]))
    assert len(steps) <= 2


def test_texts_outside_clusters_are_passed_over_where_they_are_read(spark, scratch):
    texts = spark.range(20_000).selectExpr("xxhash64(id) AS doc", "id", "id % 10 = 0 AS clustered")
    texts.write.parquet(scratch + "/texts")
    texts = spark.read.parquet(scratch + "/texts")
    rows = S.probably_in(texts, texts.where("clustered").select("doc"))
    assert rows.where("clustered").count() == 2000 and rows.count() < 2100
    joined = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in joined  # the bits go to the texts, also where tables are too large to be broadcast unasked


def test_texts_of_a_large_part_are_cut_into_shingles_slice_by_slice(monkeypatch):
    lengths = []
    monkeypatch.setattr(S, "shingles", lambda data, bounds, f=S.shingles: lengths.append(len(data)) or f(data, bounds))
    texts = [" ".join(f"w{k}" for k in range(i % 3 * 50_000, i % 3 * 50_000 + 50_000)) for i in range(12)]
    part = S.pa.record_batch({"doc": list(range(12)), "cluster": [0] * 12, "low": [0] * 12, "high": [0] * 12, "text": texts})
    (found,) = S.compared(iter([part]))
    assert {(row["doc"], row["other"]) for row in found.to_pylist()} == {(i, i % 3) for i in range(3, 12)}
    assert len(lengths) > 1 and max(lengths) <= 2 << 20
