"""Versioned tables, incremental loads and exports on small rows built here."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trama.operators.posts_cleaning import clean_posts
from trama.plans.posts_jobs import add_files, clean_table, read_partitioned, write_partitioned, write_summary_csv
from trama.sources import loads
from trama.sources.results import EXACT_CSV_READ
from trama.streaming import posts_stream
from trama.operators.posts_features import enrich_posts
from trama.sources.versioned import VersionedTable
from test_posts_rules import raw


def test_versioned_table_commits(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.version() is None and t.read("x") is None
    t.commit({"x": spark.range(3)})
    t.commit({"x": spark.range(5)})
    assert t.version() == 1 and t.read("x").count() == 5
    # an uncommitted write is invisible
    spark.range(9).write.mode("overwrite").parquet(f"{scratch}/t/v=2/x")
    assert t.read("x").count() == 5


def _loads(spark):
    a = raw(spark, [dict(archivo="landing/tweets/2024/01/08/a.csv", tweet_id="t1", likes=1),
                    dict(archivo="landing/tweets/2024/01/08/a.csv", tweet_id="t2", likes=2)])
    b = raw(spark, [dict(archivo="landing/tweets/2024/01/09/b.csv", tweet_id="t1", likes=10),
                    dict(archivo="landing/tweets/2024/01/09/b.csv", tweet_id="t2", likes=-1)])
    return a, b


def test_incremental_loads_any_order_and_repeats(spark, scratch):
    a, b = _loads(spark)
    expected = sorted(clean_posts(a.unionByName(b)).collect())
    for order, root in (([a, b], f"{scratch}/fw"), ([b, a, b, a], f"{scratch}/bw")):
        for load in order:
            add_files(load, root)
        assert sorted(clean_table(spark, root).collect()) == expected
    assert {r.tweet_id: r.likes for r in clean_table(spark, root).collect()} == {"t1": 10, "t2": 2}


def test_a_load_writes_only_new_files(spark, scratch):
    a, b = _loads(spark)
    add_files(a, f"{scratch}/t")
    before = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/t").rglob("*.parquet")}
    add_files(b, f"{scratch}/t")
    after = {p: p.stat().st_mtime_ns for p in Path(f"{scratch}/t").rglob("*.parquet")}
    assert before and before.items() < after.items()


def test_an_applied_file_is_skipped_and_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    a, b = _loads(spark)
    root = f"{scratch}/t"
    add_files(a, root)
    add_files(a.withColumn("likes", F.col("likes") + 100), root)  # the same file again
    before = sorted(clean_table(spark, root).collect())
    assert [r.likes for r in before] == [1, 2]
    # A load stops after it has written its rows, before it is published.
    commit = VersionedTable.commit

    def stopped(self, parts):
        parts["filas"].write.parquet(f"{self.root}/v={self.version() + 1}/filas")
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionedTable, "commit", stopped)
    with pytest.raises(RuntimeError):
        add_files(b, root)
    monkeypatch.setattr(VersionedTable, "commit", commit)
    assert sorted(clean_table(spark, root).collect()) == before
    add_files(b, root)
    assert [r.likes for r in sorted(clean_table(spark, root).collect())] == [10, 2]


def test_new_files_are_found_with_one_read_and_no_shuffle_of_their_rows(spark, scratch, monkeypatch):
    a, b = _loads(spark)
    a.unionByName(b).write.parquet(f"{scratch}/landing")
    add_files(a, f"{scratch}/t")
    plans, commit = [], VersionedTable.commit

    def seen(self, parts):
        plans.append(parts["filas"]._jdf.queryExecution().executedPlan().toString())
        return commit(self, parts)

    monkeypatch.setattr(VersionedTable, "commit", seen)
    add_files(spark.read.parquet(f"{scratch}/landing"), f"{scratch}/t")
    assert plans[0].count("/landing") == 1 and "Exchange hashpartitioning" not in plans[0]
    assert {r.tweet_id: r.likes for r in clean_table(spark, f"{scratch}/t").collect()} == {"t1": 10, "t2": 2}


def test_rows_without_a_file_are_left_out_and_rejected_files_count_as_applied(spark, scratch):
    bad = dict(archivo="landing/tweets/2024/01/08/a.csv", likes=None)
    add_files(raw(spark, [bad, dict(archivo=None, tweet_id="t2")]), f"{scratch}/t")
    add_files(raw(spark, [bad | dict(likes=1), dict(archivo=None, tweet_id="t3")]), f"{scratch}/t")
    assert clean_table(spark, f"{scratch}/t").collect() == []


def test_folding_keeps_rows_and_names(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "FOLD", 3)
    days = [raw(spark, [dict(archivo=f"landing/tweets/2024/01/{d:02}/f.csv", tweet_id=f"t{d % 5}", likes=d)]) for d in range(1, 9)]
    for rows in days + days[:2]:
        add_files(rows, f"{scratch}/t")
    assert {r.tweet_id: r.likes for r in clean_table(spark, f"{scratch}/t").collect()} == {"t0": 5, "t1": 6, "t2": 7, "t3": 8, "t4": 4}


def test_streams_keep_landing_files_that_are_stored_in_parts(spark, scratch):
    files = [f"landing/tweets/2024/01/{d:02}/f.csv" for d in (8, 9, 10)]
    rows = raw(spark, [dict(archivo=f, tweet_id=f"t{k}", fecha_publicacion=f"{f[15:25].replace('/', '-')} 10:00:00")
                       for f in files for k in range(8)])
    rows.repartition(4).write.parquet(f"{scratch}/landing")  # each part holds rows of every file
    for start, table in ((posts_stream.start_clean_stream, "posts"), (posts_stream.start_hourly_stream, "hours")):
        start(spark, f"{scratch}/landing", f"{scratch}/{table}", f"{scratch}/{table}-progress", max_files=1).awaitTermination()
    assert sorted(posts_stream.clean_table(spark, f"{scratch}/posts").collect()) == sorted(clean_posts(rows).collect())
    assert sorted(r.publicaciones for r in posts_stream.hourly_table(spark, f"{scratch}/hours").collect()) == [8, 8, 8]


def test_streams_take_files_in_any_order_and_with_new_progress(spark, scratch):
    # The first file to arrive holds a post dated years ahead of the others.
    days = [("2031/06/02", "2031-06-01 10:00:00"), ("2024/06/02", "2024-06-01 10:00:00"), ("2024/01/02", "2024-01-01 10:00:00")]
    for k, (day, at) in enumerate(days):
        rows = raw(spark, [dict(archivo=f"landing/tweets/{day}/f.csv", tweet_id=f"t{k}", pais="CO", fecha_publicacion=at)])
        rows.write.mode("append").parquet(f"{scratch}/landing")
        # Each file meets a job that knows nothing of what was done before.
        for start, table in ((posts_stream.start_clean_stream, "posts"), (posts_stream.start_hourly_stream, "hours")):
            start(spark, f"{scratch}/landing", f"{scratch}/{table}", f"{scratch}/{table}-progress-{k}", max_files=1).awaitTermination()
    assert {r.tweet_id for r in posts_stream.clean_table(spark, f"{scratch}/posts").collect()} == {"t0", "t1", "t2"}
    assert sorted(r.publicaciones for r in posts_stream.hourly_table(spark, f"{scratch}/hours").collect()) == [1, 1, 1]


def test_hourly_stream_reads_no_texts(spark, scratch):
    rows = raw(spark, [dict(archivo="landing/tweets/2024/01/08/f.csv", tweet_id="t1", fecha_publicacion="2024-01-08 10:00:00")])
    rows.withColumn("texto", F.lit(1.5)).write.parquet(f"{scratch}/landing")  # made up: reading numbers as texts would fail
    posts_stream.start_hourly_stream(spark, f"{scratch}/landing", f"{scratch}/hours", f"{scratch}/progress").awaitTermination()
    assert [r.publicaciones for r in posts_stream.hourly_table(spark, f"{scratch}/hours").collect()] == [1]


def test_csv_keeps_every_text(spark, scratch):
    texts = ["\tCO", "CO ", " CO", 'a "b" \\ c', "two\nlines", "x,y", "", None]
    rows = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "pais string, n int")
    write_summary_csv(rows, f"{scratch}/csv", ["pais"])
    back = spark.read.schema(rows.schema).options(**EXACT_CSV_READ).csv(f"{scratch}/csv")
    assert {r.n: r.pais for r in back.collect()} == dict(enumerate(texts))


def test_partitioned_export_round_trip(spark, scratch):
    df = enrich_posts(clean_posts(raw(spark, [dict(tweet_id="a", pais="CO"), dict(tweet_id="b", pais=""),
                                              dict(tweet_id="c", pais=None), dict(tweet_id="d", fecha_publicacion="x")])))
    write_partitioned(df, f"{scratch}/p")
    back = read_partitioned(spark, f"{scratch}/p", df.schema)
    assert back.columns == df.columns
    expected = df.withColumn("pais", F.when(F.col("pais") != "", F.col("pais")))
    assert sorted(back.collect()) == sorted(expected.collect())
    pruned = read_partitioned(spark, f"{scratch}/p", df.schema).filter("pais = 'CO' AND anio = 2024")
    assert [r.tweet_id for r in pruned.collect()] == ["a"]


def test_rows_are_rewritten_once_for_each_power_of_the_fold(monkeypatch):
    monkeypatch.setattr(loads, "FOLD", 4)
    held = {}
    for v in range(300):
        held[v] = {v}
        if v and v % 4 == 0:
            held[v] |= {load for u in loads.needed(v - 1, loads.folded(v)) for load in held[u]}
        needed = loads.needed(v)
        assert {load for u in needed for load in held[u]} == set(range(v + 1)) and len(needed) <= 3 * 5 + 1
    assert sum(map(len, held.values())) <= 300 * 5


def test_a_load_is_not_sorted_before_it_is_stored(spark, scratch):
    reduced = []
    table = loads.LoadedTable(spark, f"{scratch}/t", lambda rows: reduced.append(1) or rows.distinct())
    for name in ("a", "b", "b"):
        table.add_once(spark.createDataFrame([(1,), (1,)], "x int"), name)
    assert reduced == []
    assert table.read().collect() == [(1,)]
