"""Models learned from post text with Spark ML.

Training and scoring are distributed Spark ML stages over the clean posts;
the held-out split is a hash of tweet_id, so it never looks at text or label
and does not change with partitioning.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trama.functions.text import WHITESPACE_RUN
from trama.operators.posts_cleaning import SENTIMENT_LABELS
from trama.operators.topics import learn_topics, main_topic
from trama.plans.posts_reports import posts_clean
from trama.plans.posts_sketches import uniform
from trama.session import fresh_work_dir
from trama.sources.results import write_report
from trama.sources.tables import saved

log = logging.getLogger(__name__)


def _tokens() -> RegexTokenizer:
    return RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=WHITESPACE_RUN,
                          toLowercase=True, minTokenLength=1)


def held_out(key: str = "tweet_id", share: float = 0.2, seed: int = 7):
    return uniform(F.col(key), seed) < share


def train_sentiment_model(clean: DataFrame, features: int = 1 << 18, reg: float = 1e-4,
                          iterations: int = 60):
    """Fit a multinomial logistic regression on word presence in the text.

    Positive and negative posts carry telling words while neutral ones tend
    to lack them; a linear model with an intercept captures both.

    Returns (model, held-out accuracy, per-label held-out recall).
    """
    labeled = (clean.filter(F.col("sentimiento").isin(SENTIMENT_LABELS))
               .select("tweet_id", F.coalesce("texto", F.lit("")).alias("_text"), "sentimiento"))
    train = labeled.filter(~held_out())
    test = labeled.filter(held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="sentimiento", outputCol="_label", stringOrderType="alphabetAsc"),
        _tokens(),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features,
                  binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           regParam=reg, maxIter=iterations, predictionCol="_pred"),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.avg((F.col("_pred") == F.col("_label")).cast("double")).alias("acc"),
        *[F.avg(F.when(F.col("sentimiento") == lab, (F.col("_pred") == F.col("_label"))
                       .cast("double"))).alias(lab) for lab in SENTIMENT_LABELS]).first()
    recall = {lab: stats[lab] for lab in SENTIMENT_LABELS}
    log.info("sentiment model held-out accuracy %.4f, recall %s", stats["acc"], recall)
    return model, stats["acc"], recall


def predict_sentiment(model, clean: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(clean.select(
        "tweet_id", F.coalesce("texto", F.lit("")).alias("_text"),
        F.lit(SENTIMENT_LABELS[0]).alias("sentimiento")))
    to_label = IndexToString(inputCol="_pred", outputCol="prediccion", labels=labels)
    return to_label.transform(scored).select("tweet_id", "prediccion")


def posts_sentiment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A predicted sentiment label for every clean post; held-out accuracy and recalls are written to <out_dir>_informe."""
    clean = saved(posts_clean(spark, data_dir).select("tweet_id", "texto", "sentimiento"), "labeled-posts")
    model, accuracy, recall = train_sentiment_model(clean)
    write_report(spark, out_dir or fresh_work_dir(spark, "posts_sentiment"), exactitud=accuracy or 0.0,
                 **{f"recuperacion_{label}": value or 0.0 for label, value in recall.items()})
    return predict_sentiment(model, clean)


def posts_topic_clusters(spark: SparkSession, data_dir: str, topics: int = 8, iterations: int = 20,
                         features: int = 1 << 17, seed: int = 11) -> DataFrame:
    """Topic of each post from an LDA model over its words and hashtags, learned from all posts in `iterations` lots.

    Returns tweet_id, tema (the most likely topic), peso (its probability, 0 for a text without words) and
    palabras: the five words with most occurrences in the topic's posts, times
    the share that these are of all the word's occurrences. Words are hashed,
    so every one counts, however rare.
    """
    clean = posts_clean(spark, data_dir).select("tweet_id", F.coalesce("texto", F.lit("")).alias("_text"))
    counted = HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=features).transform(_tokens().transform(clean))
    counts = F.unwrap_udt("_counts")
    posts = saved(counted.select("tweet_id", "_tokens", counts["indices"].alias("words"), counts["values"].alias("counts"),
                                 (uniform(F.col("tweet_id"), seed) * iterations).cast("int").alias("lot")), "post-words", "lot")
    model = learn_topics(posts, topics, features, seed)
    scored = saved(posts.withColumn("_topic", main_topic(model, F.col("words"), F.col("counts"))).select(
        "tweet_id", "_tokens", F.col("_topic.topic").alias("tema"), F.col("_topic.share").alias("peso")), "post-topics")
    words = scored.select("tema", F.explode("_tokens").alias("w")).groupBy("w", "tema").agg(F.count("*").alias("n"))
    weight = F.col("n") * F.col("n") / F.sum("n").over(Window.partitionBy("w"))  # one row for each topic
    heaviest = Window.partitionBy("tema").orderBy(F.desc("weight"), "w")
    top = (words.withColumn("weight", weight).withColumn("k", F.row_number().over(heaviest)).filter("k <= 5")
           .groupBy("tema").agg(F.array_sort(F.collect_list(F.struct("k", "w"))).getField("w").alias("palabras")))
    return scored.join(F.broadcast(top), "tema", "left").select("tweet_id", "tema", "peso", "palabras")  # a row for each topic
