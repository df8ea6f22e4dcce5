"""Approximate reports within their error bounds; model quality on held-out posts."""

from pyspark.sql import functions as F

from trama.plans import posts_models, posts_reports, posts_sketches
from trama.plans.posts_reports import hashtag_occurrences


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


def test_distinct_users_within_bound(spark, small_dir):
    enriched = posts_reports.posts_enrich(spark, small_dir).cache()
    est = posts_sketches.posts_distinct_users_approx(spark, small_dir, enriched=enriched)
    period = F.concat(F.col("anio").cast("string"), F.lit("-"),
                      F.lpad(F.col("mes").cast("string"), 2, "0"))
    exact = enriched.groupBy("pais", period.alias("periodo")).agg(
        F.countDistinct("usuario_id").alias("n"))
    cond = est["pais"].eqNullSafe(exact["pais"]) & est["periodo"].eqNullSafe(exact["periodo"])
    both = est.join(exact, cond, "full").collect()
    assert all(r.usuarios is not None and r.n is not None and _within(r.usuarios, r.n) for r in both)
    reach = posts_sketches.posts_hashtag_reach_approx(spark, small_dir, enriched=enriched)
    true = hashtag_occurrences(enriched, "usuario_id").groupBy("hashtag").agg(
        F.countDistinct("usuario_id").alias("n"))
    both = reach.join(true, "hashtag", "full").collect()
    assert all(r.autores is not None and r.n is not None and _within(r.autores, r.n) for r in both)


def test_quantiles_rank_bounds(spark, small_dir):
    enriched = posts_reports.posts_enrich(spark, small_dir)
    got = posts_sketches.posts_likes_quantiles_approx(spark, small_dir, enriched=enriched).collect()
    values = {}
    for r in enriched.select("pais", "likes").collect():
        values.setdefault(r.pais, []).append(r.likes)
    for row in got:
        vals = values[row.pais]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_heavy_hitters_cover_threshold(spark, small_dir):
    enriched = posts_reports.posts_enrich(spark, small_dir)
    counts = {r.hashtag: r["count"] for r in hashtag_occurrences(enriched).groupBy("hashtag").count().collect()}
    total = sum(counts.values())
    got = {r.hashtag: r.apariciones for r in
           posts_sketches.posts_hashtag_heavy_hitters_approx(spark, small_dir, enriched=enriched).collect()}
    assert {h for h, c in counts.items() if c >= 0.005 * total} <= set(got)
    assert all(counts[h] >= 0.004 * total and abs(c - counts[h]) <= 0.001 * total for h, c in got.items())


def test_sentiment_model_held_out_quality(spark, data_root):
    clean = posts_reports.posts_clean(spark, f"{data_root}/sf0.01")
    _, accuracy, recall = posts_models.train_sentiment_model(clean)
    assert accuracy >= 0.70
    assert min(recall.values()) >= 0.5


def test_every_post_has_a_topic_with_five_words(spark, small_dir):
    from trama.plans.posts_models import posts_topic_clusters
    from trama.plans.posts_reports import posts_clean
    got = posts_topic_clusters(spark, small_dir, topics=3, iterations=3).collect()
    assert len(got) == posts_clean(spark, small_dir).count()
    assert all(r.tema in range(3) and 0 <= r.peso <= 1 and len(r.palabras) == 5 for r in got)


def test_posts_are_cleaned_once_for_learning_and_prediction(spark, small_dir):
    got = posts_models.posts_sentiment_classifier(spark, small_dir)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
