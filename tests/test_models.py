"""Survival classifier and age model meet their quality bars on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans import models
from tablewright.plans.passengers import passengers_test_table, training
from tests.conftest import data_dir


def _accuracy(df):
    return df.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double"))).first()[0]


def test_classifier_quality(spark):
    base = data_dir("sf0.01")
    train, test = training(spark, base), passengers_test_table(spark, base)
    out = models.survival_predictions(train, test)
    assert out.count() == train.count() + test.count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    scored = out.where("split = 'train'").join(train.select("passenger_id", "survived", "sex"), "passenger_id")
    by_sex = scored.withColumn("prediction", (F.lower(F.trim("sex")) == "female").cast("int"))
    assert _accuracy(scored) >= max(0.80, _accuracy(by_sex))
    fit, held = train.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_survival_model(fit)
    held_scored = models.predict_survival(model, held, "x").join(held.select("passenger_id", "survived"), "passenger_id")
    assert _accuracy(held_scored) >= 0.80


def test_age_model_beats_the_mean(spark):
    base = data_dir("sf0.01")
    people = models.all_passengers(training(spark, base), passengers_test_table(spark, base))
    known = people.where(F.col("age").isNotNull())
    fit, held = known.randomSplit([0.8, 0.2], seed=5)
    est = models.estimate_ages(models.fit_age_model(fit), held).join(
        held.select("passenger_id", F.col("age").cast("double").alias("age")), "passenger_id")
    mean = fit.agg(F.avg(F.col("age").cast("double"))).first()[0]
    r = est.agg(F.avg(F.abs(F.col("age_estimate") - F.col("age"))).alias("mae"),
                F.avg(F.abs(F.lit(mean) - F.col("age"))).alias("base")).first()
    assert r["mae"] <= 0.8 * r["base"]
    missing = models.impute_ages(training(spark, base), passengers_test_table(spark, base))
    assert missing.where((F.col("age_estimate") <= 0) | (F.col("age_estimate") > 100)).count() == 0
    assert missing.count() == people.where(F.col("age").isNull()).count()
