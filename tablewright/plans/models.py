"""Survival classifier and age imputation with Spark ML.

Features are built with built-in column expressions and mapped onto small fixed vocabularies
(sex, title taken from the name, port), so no step collects distinct values of a free-text
column to the driver.  Missing numbers are filled with medians computed by Spark's ``Imputer``
(a distributed quantile sketch).  The prepared input is persisted (memory, spilling to disk)
while a model trains, because tree learners scan it once per level.  Both models are random forests, trained by Spark ML across
the cluster: all trees grow level by level together, so training takes one pass over the data
per tree level rather than one per boosting round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.passengers import baseline, passengers_test_table, training

# Honorifics that carry age and sex information; anything else maps to "other".
TITLES = ["mr", "mrs", "miss", "master", "dr", "rev", "ms", "mlle", "mme", "col", "major", "capt"]
PORTS = ["s", "c", "q"]
SEED = 17


def passenger_features(df: DataFrame) -> DataFrame:
    """Numeric model inputs for passengers (training or test shape)."""
    sex = F.lower(F.trim(F.col("sex")))
    title = F.lower(F.regexp_extract(F.col("name"), r",\s*([^.,]+)\.", 1))
    port = F.lower(F.trim(F.col("embarked")))
    cols = [
        F.when(sex == "female", 1.0).when(sex == "male", 0.0).otherwise(0.5).alias("f_female"),
        F.coalesce(F.col("pclass").cast("double"), F.lit(2.0)).alias("f_pclass"),
        F.col("age").cast("double").alias("f_age"),
        F.col("fare").cast("double").alias("f_fare"),
        F.coalesce(F.col("sib_sp").cast("double"), F.lit(0.0)).alias("f_sib_sp"),
        F.coalesce(F.col("parch").cast("double"), F.lit(0.0)).alias("f_parch"),
        F.coalesce((F.col("sib_sp") + F.col("parch")).cast("double"), F.lit(0.0)).alias("f_family"),
        F.col("cabin").isNotNull().cast("double").alias("f_has_cabin"),
        F.col("age").isNull().cast("double").alias("f_age_missing"),
        F.split(F.coalesce(F.col("cabin"), F.lit("")), " ").getItem(0).substr(1, 1).alias("_deck"),
    ]
    out = df.select("*", *cols)
    for t in TITLES:
        out = out.withColumn(f"f_title_{t}", F.coalesce((title == t).cast("double"), F.lit(0.0)))
    for p in PORTS:
        out = out.withColumn(f"f_port_{p}", F.coalesce((port == p).cast("double"), F.lit(0.0)))
    for d in "ABCDEFG":
        out = out.withColumn(f"f_deck_{d}", F.coalesce((F.col("_deck") == d).cast("double"), F.lit(0.0)))
    return out.drop("_deck")


def _feature_names(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [c for c in df.columns if c.startswith("f_") and c not in exclude]


def fit_survival_model(train: DataFrame) -> PipelineModel:
    """Fit the classifier on training passengers (label ``survived``)."""
    data = passenger_features(train).withColumn("label", F.col("survived").cast("double"))
    names = _feature_names(data)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    numeric = ["f_age", "f_fare"]
    stages = [
        Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median"),
        VectorAssembler(
            inputCols=[f"{c}_filled" if c in numeric else c for c in names],
            outputCol="features",
            handleInvalid="keep",
        ),
        RandomForestClassifier(numTrees=80, maxDepth=8, seed=SEED),
    ]
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def predict_survival(model: PipelineModel, df: DataFrame, split: str) -> DataFrame:
    """passenger_id, split, probability of survival and the 0/1 prediction (p >= 0.5)."""
    scored = model.transform(passenger_features(df))
    p = vector_to_array("probability")[1]
    return scored.select(
        "passenger_id",
        F.lit(split).alias("split"),
        p.alias("probability"),
        (p >= 0.5).cast("int").alias("prediction"),
    )


def survival_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    model = fit_survival_model(train)
    return predict_survival(model, train, "train").unionByName(predict_survival(model, test, "test"))


def fit_age_model(known: DataFrame) -> PipelineModel:
    """Fit the age regressor on passengers with a known age (``survived`` is not used)."""
    data = passenger_features(known).withColumn("label", F.col("age").cast("double"))
    names = _feature_names(data, exclude=("f_age", "f_age_missing"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    stages = [
        Imputer(inputCols=["f_fare"], outputCols=["f_fare_filled"], strategy="median"),
        VectorAssembler(
            inputCols=["f_fare_filled" if c == "f_fare" else c for c in names],
            outputCol="features",
            handleInvalid="keep",
        ),
        RandomForestRegressor(numTrees=80, maxDepth=8, seed=SEED),
    ]
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def estimate_ages(model: PipelineModel, df: DataFrame) -> DataFrame:
    """passenger_id and age_estimate (kept within (0, 100])."""
    scored = model.transform(passenger_features(df))
    return scored.select(
        "passenger_id",
        F.least(F.greatest(F.col("prediction"), F.lit(0.1)), F.lit(100.0)).alias("age_estimate"),
    )


def all_passengers(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.drop("survived").unionByName(test)


def impute_ages(train: DataFrame, test: DataFrame) -> DataFrame:
    people = all_passengers(train, test)
    model = fit_age_model(people.where(F.col("age").isNotNull()))
    return estimate_ages(model, people.where(F.col("age").isNull()))


def baseline_agreement(predictions: DataFrame, model_test: DataFrame) -> DataFrame:
    """How often the stored baseline agrees with the model on test passengers: one row per
    lower-cased sex (``scope`` 'sex', NULL sex its own group) and one overall row (``scope``
    'all')."""
    both = predictions.join(model_test.select("passenger_id", "prediction", "sex"), "passenger_id")
    agg = [
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("survived") == F.col("prediction")).alias("agree"),
        F.avg(F.col("survived").cast("double")).alias("baseline_rate"),
        F.avg(F.col("prediction").cast("double")).alias("model_rate"),
    ]
    per_sex = both.groupBy(F.lit("sex").alias("scope"), F.lower(F.trim("sex")).alias("sex")).agg(*agg)
    overall = both.agg(*agg).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("sex"), "*"
    )
    return per_sex.unionByName(overall).withColumn(
        "agreement", F.col("agree") / F.col("compared")
    )


# -- queries over a base folder -------------------------------------------------------------


def survival_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival_predictions(training(spark, base_dir), passengers_test_table(spark, base_dir))


def age_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_ages(training(spark, base_dir), passengers_test_table(spark, base_dir))


def baseline_vs_model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = training(spark, base_dir), passengers_test_table(spark, base_dir)
    model = fit_survival_model(train)
    scored = predict_survival(model, test, "test").join(test.select("passenger_id", "sex"), "passenger_id")
    return baseline_agreement(baseline(spark, base_dir), scored)
