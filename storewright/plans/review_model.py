"""Predicting a review's rating class from its text.

The classes follow the review mart: a rating of 4 or more is ``positive``,
2 or less ``negative``, anything else ``neutral`` (ratings are not range
checked, so a 0 is negative and a 6 positive).  Training uses the latest
state of every review id that has both a rating and a text.

The model is a Spark ML pipeline, trained and scored on the executors:
lower-cased word tokens and word pairs are hashed into one fixed-width term
vector (no vocabulary is collected on the driver, so the feature size does
not grow with the data), weighted by inverse document frequency, and fed to
a multinomial logistic regression.  Negations such as "not" are kept: they
carry the sentiment.

Evaluation holds out a share of the reviews, chosen by a hash of their id, and reports per-class
precision, recall and F1 plus overall accuracy, next to the accuracy of
always predicting the most common training class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.functions.numbers import safe_divide

CLASSES = ("negative", "neutral", "positive")
HASH_FEATURES = 1 << 16
# A word of any script, or one sign such as an emoji.
TOKEN = r"[\p{L}\p{M}\p{N}']+|[^\s\p{L}\p{M}\p{N}\p{P}]"

METRIC_COLUMNS = (
    "split", "rating_class", "reviews", "predicted", "correct", "precision", "recall", "f1", "baseline_accuracy",
)


def rating_class(rating) -> Column:
    """``positive`` for 4 and up, ``negative`` for 2 and down, else ``neutral``; NULL stays NULL."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (
        F.when(r.isNull(), F.lit(None))
        .when(r >= 4, F.lit("positive"))
        .when(r <= 2, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating and a text, with their ``rating_class``."""
    return reviews.filter(F.col("rating").isNotNull() & F.col("review_text").isNotNull()).withColumn(
        "rating_class", rating_class("rating")
    )


def rating_pipeline(reg_param: float = 0.02, max_iter: int = 100) -> Pipeline:
    """Text to rating class: tokens and word pairs, hashed term frequencies, IDF, logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="rating_class", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="review_text", outputCol="words", pattern=TOKEN, gaps=False, toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter),
        ]
    )


def fit_rating_model(train: DataFrame, **params) -> PipelineModel:
    return rating_pipeline(**params).fit(train)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``predicted_class``."""
    labels = model.stages[0].labels
    scored = model.transform(reviews)
    out = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels).transform(scored)
    return out.drop("label", "words", "pairs", "terms", "tf", "features", "rawPrediction", "probability", "prediction")


def class_metrics(scored: DataFrame, split: str, baseline: Column) -> DataFrame:
    """Per-class and overall (``rating_class = 'all'``) metrics of scored reviews."""
    per_true = scored.groupBy("rating_class").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("predicted_class") == F.col("rating_class")).alias("correct"),
    )
    per_pred = scored.groupBy(F.col("predicted_class").alias("rating_class")).agg(F.count(F.lit(1)).alias("predicted"))
    per_class = (
        per_true.join(per_pred, "rating_class", "full")
        .select(
            "rating_class",
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("correct", F.lit(0)).alias("correct"),
        )
    )
    overall = per_class.agg(
        F.lit("all").alias("rating_class"),
        F.sum("reviews").alias("reviews"),
        F.sum("predicted").alias("predicted"),
        F.sum("correct").alias("correct"),
    )
    rows = per_class.unionByName(overall)
    precision = safe_divide(F.col("correct"), F.col("predicted"))
    recall = safe_divide(F.col("correct"), F.col("reviews"))
    return rows.select(
        F.lit(split).alias("split"),
        "rating_class",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("correct").cast("bigint").alias("correct"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_divide(2 * precision * recall, precision + recall).alias("f1"),
        baseline.alias("baseline_accuracy"),
    )


def train_and_evaluate(reviews: DataFrame, held_out: float = 0.2, seed: int = 17, **params):
    """Fit on a random share of the rated reviews and score both shares.

    Returns ``(model, metrics)``; ``metrics`` has :data:`METRIC_COLUMNS`,
    one row per split and class plus an ``all`` row per split.
    """
    rated = rated_reviews(reviews).select("id", "review_text", "rating_class")
    in_test = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(10_000)) < int(held_out * 10_000)
    train, test = rated.filter(~in_test), rated.filter(in_test)
    model = fit_rating_model(train, **params)
    # The most common training class: one aggregated row per class (at most three).
    top = train.groupBy("rating_class").count().orderBy(F.col("count").desc(), "rating_class").first()
    top_class = top["rating_class"] if top is not None else None
    frames = []
    for name, part in (("train", train), ("test", test)):
        baseline = part.agg(
            safe_divide(F.count_if(F.col("rating_class") == F.lit(top_class)), F.count(F.lit(1)))
        ).scalar()
        frames.append(class_metrics(predict(model, part), name, F.lit(baseline).cast("double")))
    return model, frames[0].unionByName(frames[1])


def score_reviews(reviews: DataFrame, folds: int = 3, **params) -> DataFrame:
    """All ``reviews`` with the class that a model trained on rated ones predicts from the text.

    Each text is scored by a model that has not been trained on it, or it would
    mostly repeat the rating it was trained with.  Texts that differ only in
    case or outer white space are in the same one of the ``folds``.  Reviews
    without text have no predicted class, and unrated ones no rating class;
    ``disagrees`` is true only if both are there and differ.
    """
    blank = F.coalesce(F.col("review_text"), F.lit("")).rlike(r"^[\s\p{Z}]*$")
    bare = F.regexp_replace(F.lower(F.coalesce("review_text", F.lit(""))), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    texts = reviews.select(
        "id", "rating", F.col("review_text").alias("text"), blank.alias("blank"), bare.alias("review_text"),
        rating_class("rating").alias("rating_class"), F.pmod(F.xxhash64(bare), F.lit(folds)).alias("fold"),
    )
    scored = None
    for fold in range(folds):
        train = texts.filter((F.col("fold") != fold) & ~F.col("blank") & F.col("rating_class").isNotNull())
        model = fit_rating_model(train.select("id", "review_text", "rating_class"), **params)
        part = predict(model, texts.filter(F.col("fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    predicted = F.when(~F.col("blank"), F.col("predicted_class"))
    return scored.select(
        "id", "rating", F.col("text").alias("review_text"), "rating_class", predicted.alias("predicted_class"),
        F.coalesce(F.col("rating_class") != predicted, F.lit(False)).alias("disagrees"),
    )
