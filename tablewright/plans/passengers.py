"""Passenger lists: keyed load with quarantine, checks, reports, cube and travelling parties.

The training table keeps one row per ``passenger_id``: exact repeats count once, and an id still
carried by differing rows is quarantined rather than guessed.  Parties are the connected
components of passengers sharing a ticket or a cabin, across training and test lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import exact_mean
from tablewright.operators import (
    connected_components,
    duplicate_keys,
    missing_references,
    overlong_text,
    unique_by_key,
)
from tablewright.session import new_run_dir
from tablewright.sources import REPLACE, STORED, SnapshotStore, append_new_keys, export_all, json_array_lines
from tablewright.tables import DECLARED, PASSENGER_COLUMNS, PASSENGERS_SCHEMA, TEST_PASSENGER_COLUMNS, read_table

# Declared text lengths in characters.
TEXT_LIMITS = {"name": 255, "sex": 10, "ticket": 20, "cabin": 20, "embarked": 1}
YOUNGEST_K = 10
MISSING_AGE_K = 5
FIRST_CLASS_K = 5
CUBE_COLUMNS = ["pclass", "sex", "embarked"]


def raw_training(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers").select(*PASSENGER_COLUMNS)


def passengers_test_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers_test").select(*TEST_PASSENGER_COLUMNS)


def baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gender_submission").select("passenger_id", "survived")


def keyed_training(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training table, quarantine) under the primary key passenger_id."""
    return unique_by_key(raw, "passenger_id", PASSENGER_COLUMNS)


def training(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_training(raw_training(spark, base_dir))[0]


# -- reports --------------------------------------------------------------------------------


def youngest_survivors(train: DataFrame, k: int = YOUNGEST_K) -> DataFrame:
    return (
        train.where(F.col("survived") == 1)
        .orderBy(F.col("age").asc_nulls_last(), "passenger_id")
        .limit(k)
    )


def by_sex(train: DataFrame) -> DataFrame:
    return train.groupBy("sex").agg(
        exact_mean("age").alias("avg_age"), F.max("fare").alias("max_fare")
    )


def per_class(train: DataFrame) -> DataFrame:
    return train.groupBy("pclass").agg(F.count(F.lit(1)).alias("passenger_count"))


def missing_age(train: DataFrame, k: int = MISSING_AGE_K) -> DataFrame:
    return train.where(F.col("age").isNull()).orderBy("passenger_id").limit(k)


def outcome_by_sex(train: DataFrame) -> DataFrame:
    """Counts per (survived, sex), sorted on both (the order is part of the report)."""
    return (
        train.groupBy("survived", "sex")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("survived").asc_nulls_last(), F.col("sex").asc_nulls_last())
    )


def first_class_by_age(test: DataFrame, k: int = FIRST_CLASS_K) -> DataFrame:
    return (
        test.where(F.col("pclass") == 1)
        .orderBy(F.col("age").desc_nulls_first(), "passenger_id")
        .limit(k)
    )


def per_outcome(train: DataFrame) -> DataFrame:
    return train.groupBy("survived").agg(F.count(F.lit(1)).alias("passenger_count"))


def survival_cube(train: DataFrame) -> DataFrame:
    """Counts and survival rate for every subset of (pclass, sex, embarked), subtotals named."""
    cubed = train.cube(*CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("survived") == 1).alias("survivors"),
        *[F.grouping(c).alias(f"_g_{c}") for c in CUBE_COLUMNS],
    )
    grouping = F.concat_ws(
        "+", *[F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in CUBE_COLUMNS]
    )
    return cubed.select(
        grouping.alias("grouping"),
        *CUBE_COLUMNS,
        "passengers",
        "survivors",
        (F.col("survivors") / F.col("passengers")).alias("rate"),
    )


def duplicate_passenger_keys(train_raw: DataFrame, test: DataFrame) -> DataFrame:
    return duplicate_keys(train_raw, "passenger_id").select(
        F.lit("train").alias("table_name"), "*"
    ).unionByName(
        duplicate_keys(test, "passenger_id").select(F.lit("test").alias("table_name"), "*")
    )


def baseline_orphans(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Baseline rows naming no test passenger ('orphan') and test passengers with no baseline
    row ('missing')."""
    orphans = missing_references(predictions, test, "passenger_id").select(
        "passenger_id", F.lit("orphan").alias("problem")
    )
    missing = missing_references(test, predictions, "passenger_id").select(
        "passenger_id", F.lit("missing").alias("problem")
    )
    return orphans.unionByName(missing)


def overlong_passenger_text(train_raw: DataFrame, test: DataFrame) -> DataFrame:
    return overlong_text(train_raw, "train", "passenger_id", TEXT_LIMITS).unionByName(
        overlong_text(test, "test", "passenger_id", TEXT_LIMITS)
    )


def travelling_parties(train: DataFrame, test: DataFrame) -> DataFrame:
    """passenger_id, group_id (smallest id in the party) and group_size, over both lists.

    Tickets and cabins are tagged before linking so a ticket never matches a cabin text."""
    people = train.select("passenger_id", "ticket", "cabin").unionByName(
        test.select("passenger_id", "ticket", "cabin")
    )
    entities = people.select(F.col("passenger_id").alias("node"))
    links = people.select(
        F.col("passenger_id").alias("node"), F.concat(F.lit("ticket:"), "ticket").alias("value")
    ).unionByName(
        people.select(
            F.col("passenger_id").alias("node"), F.concat(F.lit("cabin:"), "cabin").alias("value")
        )
    )
    labels = connected_components(entities, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "component").select(
        F.col("node").alias("passenger_id"), F.col("component").alias("group_id"), "group_size"
    )


def survival_by_party_size(train: DataFrame, parties: DataFrame) -> DataFrame:
    """Passengers, survivors and survival rate per party size; neither list is ever broadcast."""
    return (
        train.select("passenger_id", "survived")
        .join(parties.hint("merge"), "passenger_id")
        .groupBy("group_size")
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.count_if(F.col("survived") == 1).alias("survivors"),
        )
        .withColumn("rate", F.col("survivors") / F.col("passengers"))
    )


REPORTS = {
    "passengers_youngest_survivors": youngest_survivors,
    "passengers_by_sex": by_sex,
    "passengers_per_class": per_class,
    "passengers_missing_age": missing_age,
    "passengers_outcome_by_sex": outcome_by_sex,
    "passengers_per_outcome": per_outcome,
}


def load_and_report(
    spark: SparkSession, train_raw: DataFrame, test: DataFrame, predictions: DataFrame, root: str
) -> DataFrame:
    """Store the keyed training table, test table and baseline; report and publish.

    Quarantined rows, baseline rows without a test passenger and over-long text are stored
    as reports next to the tables; the seven passenger reports are exported as JSON lines."""
    store = SnapshotStore(spark, root, DECLARED)
    kept, quarantined = keyed_training(train_raw)
    staged = {
        "train": kept,
        "train_quarantine": quarantined,
        "test": test,
        "gender_submission": predictions,
        "baseline_orphans": baseline_orphans(predictions, test).where(F.col("problem") == "orphan"),
        "overlong_text": overlong_passenger_text(train_raw, test),
    }
    store.commit({name: (REPLACE, path) for name, path in store.stage_all(staged).items()})
    stored, stored_test = store.read("train"), store.read("test")
    exports = {name: json_array_lines(report(stored)) for name, report in REPORTS.items()}
    exports["passengers_first_class_by_age"] = json_array_lines(first_class_by_age(stored_test))
    export_all(store, exports)
    return stored


def load_delivery(store: SnapshotStore, rows: DataFrame, delivery: str) -> None:
    """Add a delivered passenger list to the stored training table, refusing ids that it already holds."""
    append_new_keys(store, "train", rows.select(*PASSENGER_COLUMNS), "passenger_id", delivery)


def delivered(store: SnapshotStore) -> DataFrame:
    """Every distinct passenger row delivered so far, with its outcome."""
    return store.read("train", PASSENGERS_SCHEMA).withColumn("outcome", F.lit(STORED)).unionByName(
        store.read("train_refused", f"{PASSENGERS_SCHEMA}, outcome STRING")
    )


# -- queries over a base folder -------------------------------------------------------------


def passengers_load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_and_report(
        spark, raw_training(spark, base_dir), passengers_test_table(spark, base_dir),
        baseline(spark, base_dir), new_run_dir(spark, "passengers"),
    )


def passengers_youngest_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    return youngest_survivors(training(spark, base_dir))


def passengers_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_sex(training(spark, base_dir))


def passengers_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_class(training(spark, base_dir))


def passengers_missing_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_age(training(spark, base_dir))


def passengers_outcome_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_by_sex(training(spark, base_dir))


def passengers_first_class_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_class_by_age(passengers_test_table(spark, base_dir))


def passengers_per_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_outcome(training(spark, base_dir))


def passengers_survival_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return survival_cube(training(spark, base_dir))


def passengers_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_passenger_keys(raw_training(spark, base_dir), passengers_test_table(spark, base_dir))


def gender_submission_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_orphans(baseline(spark, base_dir), passengers_test_table(spark, base_dir))


def passengers_overlong_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlong_passenger_text(raw_training(spark, base_dir), passengers_test_table(spark, base_dir))


def passenger_family_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return travelling_parties(training(spark, base_dir), passengers_test_table(spark, base_dir))


def survival_by_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    train = training(spark, base_dir)
    return survival_by_party_size(train, travelling_parties(train, passengers_test_table(spark, base_dir)))


# -- the same results stated in SQL (DuckDB dialect) over the raw tables, for the tests -----

TRAINING_TABLE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM passengers)
WHERE passenger_id IN (SELECT passenger_id FROM (SELECT DISTINCT * FROM passengers)
                       GROUP BY passenger_id HAVING COUNT(*) = 1)
"""
PASSENGERS_LOAD_AND_REPORT_SQL = TRAINING_TABLE_SQL
PASSENGERS_YOUNGEST_SURVIVORS_SQL = f"""
SELECT * FROM ({TRAINING_TABLE_SQL}) WHERE survived = 1
ORDER BY age ASC NULLS LAST, passenger_id LIMIT 10
"""
PASSENGERS_BY_SEX_SQL = f"""
SELECT sex, CAST(SUM(age) AS DOUBLE) / COUNT(age) AS avg_age, MAX(fare) AS max_fare
FROM ({TRAINING_TABLE_SQL}) GROUP BY sex
"""
PASSENGERS_PER_CLASS_SQL = f"""
SELECT pclass, COUNT(*) AS passenger_count FROM ({TRAINING_TABLE_SQL}) GROUP BY pclass
"""
PASSENGERS_MISSING_AGE_SQL = f"""
SELECT * FROM ({TRAINING_TABLE_SQL}) WHERE age IS NULL ORDER BY passenger_id LIMIT 5
"""
PASSENGERS_OUTCOME_BY_SEX_SQL = f"""
SELECT survived, sex, COUNT(*) AS count FROM ({TRAINING_TABLE_SQL}) GROUP BY survived, sex
ORDER BY survived ASC NULLS LAST, sex ASC NULLS LAST
"""
PASSENGERS_FIRST_CLASS_BY_AGE_SQL = """
SELECT * FROM passengers_test WHERE pclass = 1
ORDER BY age DESC NULLS FIRST, passenger_id LIMIT 5
"""
PASSENGERS_PER_OUTCOME_SQL = f"""
SELECT survived, COUNT(*) AS passenger_count FROM ({TRAINING_TABLE_SQL}) GROUP BY survived
"""
PASSENGERS_SURVIVAL_CUBE_SQL = f"""
SELECT concat_ws('+', CASE WHEN GROUPING(pclass) = 0 THEN 'pclass' END,
                      CASE WHEN GROUPING(sex) = 0 THEN 'sex' END,
                      CASE WHEN GROUPING(embarked) = 0 THEN 'embarked' END) AS grouping,
       pclass, sex, embarked, COUNT(*) AS passengers,
       COUNT(*) FILTER (WHERE survived = 1) AS survivors,
       COUNT(*) FILTER (WHERE survived = 1) / COUNT(*) AS rate
FROM ({TRAINING_TABLE_SQL}) GROUP BY CUBE (pclass, sex, embarked)
"""
PASSENGERS_DUPLICATE_KEYS_SQL = """
SELECT 'train' AS table_name, passenger_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM passengers d
                              WHERE d.passenger_id IS NOT DISTINCT FROM p.passenger_id))
           AS distinct_rows
FROM passengers p GROUP BY passenger_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'test', passenger_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM passengers_test d
                              WHERE d.passenger_id IS NOT DISTINCT FROM t.passenger_id))
FROM passengers_test t GROUP BY passenger_id HAVING COUNT(*) > 1
"""
GENDER_SUBMISSION_ORPHANS_SQL = """
SELECT passenger_id, 'orphan' AS problem FROM gender_submission g
WHERE passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers_test t WHERE t.passenger_id = g.passenger_id)
UNION ALL
SELECT passenger_id, 'missing' FROM passengers_test t
WHERE passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gender_submission g WHERE g.passenger_id = t.passenger_id)
"""
_OVERLONG_PARTS = [
    f"SELECT '{table}' AS table_name, passenger_id, '{c}' AS column_name, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {source} WHERE length({c}) > {n}"
    for table, source in (("train", "passengers"), ("test", "passengers_test"))
    for c, n in TEXT_LIMITS.items()
]
PASSENGERS_OVERLONG_TEXT_SQL = "\nUNION ALL\n".join(_OVERLONG_PARTS)
