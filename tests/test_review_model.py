"""The rating-class model beats the majority class on held-out made-up reviews."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storewright.plans import review_model

# Made-up review texts: each class draws mostly from its own words, with
# shared filler words and a few NULL ratings and texts that must be skipped.
WORDS = {
    5: ["great", "love", "perfect", "sturdy", "fast"],
    1: ["broken", "refund", "poor", "stopped", "missing"],
    3: ["okay", "average", "fine", "decent", "fair"],
}
FILLER = ["box", "cable", "kitchen", "strap", "color", "setup"]


def _reviews(spark, n=240, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rating = rnd.choice([5, 5, 1, 3])
        words = rnd.choices(WORDS[rating], k=3) + rnd.choices(FILLER, k=3)
        rnd.shuffle(words)
        rows.append((f"r{i}", rating, " ".join(words).capitalize() + "."))
    rows += [("n1", None, "great love"), ("n2", 4, None), ("z0", 0, "broken poor refund"), ("z6", 6, "great perfect")]
    return spark.createDataFrame(rows, "id string, rating bigint, review_text string")


def test_rating_class_thresholds(spark):
    df = spark.createDataFrame([(r,) for r in [None, 0, 1, 2, 3, 4, 5, 6]], "rating bigint")
    got = [r[0] for r in df.select(review_model.rating_class("rating")).collect()]
    assert got == [None, "negative", "negative", "negative", "neutral", "positive", "positive", "positive"]


def test_model_beats_majority_on_held_out_reviews(spark):
    _, metrics = review_model.train_and_evaluate(_reviews(spark), held_out=0.25, seed=5)
    assert tuple(metrics.columns) == review_model.METRIC_COLUMNS
    overall = {r["split"]: r for r in metrics.filter(F.col("rating_class") == "all").collect()}
    assert overall["train"]["reviews"] + overall["test"]["reviews"] == 242  # the two NULL rows are skipped
    test = overall["test"]
    assert test["recall"] >= 0.9
    assert test["recall"] > test["baseline_accuracy"]
