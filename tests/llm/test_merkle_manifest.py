"""The manifest against a plain tree built in Python."""

import hashlib

from pyspark.sql import functions as F

from trama.llm import merkle_manifest as M

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of a list of digests, and each one's list of (before, after)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([h(*r) for r in runs])
    return root, [[("".join(r[:k]), "".join(r[k + 1:])), *above[i]] for i, r in enumerate(runs) for k in range(len(r))]


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree([leaf(r) for r in order(sources[s])]) for s in names]
    root, above = tree([t[0] for t in tops])
    return sorted((repr(r[0]), leaf(r), top, root, repr(own + up)) for s, (top, proofs), up in zip(names, tops, above, strict=True)
                  for r, own in zip(order(sources[s]), proofs, strict=True))


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))


def found(spark, rows):
    got = M.prove(spark.createDataFrame(rows, COLUMNS).withColumn("tree", F.lit("clash")).withColumn("place", F.lit(1))).collect()
    return sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, repr([(p.before, p.after) for p in r.proof])) for r in got)


def test_proofs_equal_a_plain_tree(spark):
    # Sizes around powers of 16, ids far apart and negative, one source alone.
    rows = [(i * 7, "big", "en", i, f"text {i}") for i in range(273)]
    rows += [(i, "exact", None, None, "ä" * i) for i in range(16)]
    rows += [(1 << (3 * i), "far", "", 0, "") for i in range(20)] + [(-(1 << 63), "far", "de", 1, None), (-5, "far", "de", 1, "x")]
    rows += [(3, "alone", "en", 1, "a"), (4, None, "en", 1, "b"), (5, "", "en", 1, "c"), (6, "é", None, None, None)]
    assert found(spark, rows) == expected(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "s", "en", 1, f"t{i}") for i in range(40)] + [(7, "s", "en", 1, "same")] * 20 + [(7, "s", "en", 2, "other"), (8, "s", None, 1, "z")]
    assert found(spark, rows) == expected(rows)


def test_empty_table_and_single_row(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "s", "en", 1, "a")]) == expected([(1, "s", "en", 1, "a")])


def test_a_changed_text_gives_another_root(spark):
    docs = spark.createDataFrame([(i, f"s{i % 20}", "en", 1, f"Text {i}") for i in range(400)], COLUMNS)
    changed = F.when(F.col("doc_id") % 10 == 0, F.lower("text")).otherwise(F.col("text"))
    rows = M.prove(docs, M.leaf_digest(*M.FIELDS[:4], changed))
    rows = rows.select("doc_id", (M.folded(F.col("received"), F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert len(rows) == 400 and all(r.ok == (r.doc_id % 10 != 0) for r in rows)
