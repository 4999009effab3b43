"""A sentiment model learnt from forum posts that the lexicon has labelled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.patterns import POLARITY_TOKEN
from tickerflow.functions.sentiment import sentiment_label
from tickerflow.functions.text import combine_text
from tickerflow.plans.common import lexicon
from tickerflow.plans.forum import current_posts
from tickerflow.session import new_work_dir

LABELS = ["negative", "neutral", "positive"]
#: Posts created before this time (UTC) teach the model; it labels the others.
LEARN_UNTIL = "2026-03-23 00:00:00"
#: Slots that words are hashed into.
SLOTS = 1 << 16


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a model to ``text`` and its ``sentiment``; at least one row is needed."""
    number = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("sentiment")) - 1
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=POLARITY_TOKEN, gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=SLOTS),
        LogisticRegression(labelCol="number", predictionCol="class", regParam=1e-3, maxIter=60, family="multinomial"),
        IndexToString(inputCol="class", outputCol="predicted", labels=LABELS),
    ]
    return Pipeline(stages=steps).fit(labelled.select("text", number.cast("double").alias("number")))


def agreement(predictions: DataFrame) -> float | None:
    """Share of posts that the model labels as the lexicon does; None without posts."""
    same = (F.col("predicted") == F.col("lexicon_label")).cast("double")
    return predictions.agg(F.avg(same)).first()[0]


def train_sentiment_model(spark: SparkSession, folder: str, learn_until: str = LEARN_UNTIL) -> DataFrame:
    """Learn from the earlier posts, save the model, and label the later posts with it.

    The share of labels equal to the lexicon's is printed.
    """
    path = new_work_dir(spark, "sentiment-model")
    posts = current_posts(spark, folder).select("post_id", "created_utc", combine_text("title", "selftext").alias("text"))
    early = F.col("created_utc") < F.unix_seconds(F.to_timestamp(F.lit(learn_until)))
    taught = posts.where(early).withColumn("sentiment", sentiment_label(F.col("text"), lexicon(spark, folder)))
    train(taught).save(f"{path}/model")
    later = PipelineModel.load(f"{path}/model").transform(posts.where(~early)).select("post_id", "text", "predicted")
    label = sentiment_label(F.col("text"), lexicon(spark, folder)).alias("lexicon_label")
    later.select("post_id", label, "predicted").write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    print(f"labels equal to the lexicon's: {agreement(labels)}")
    return labels
