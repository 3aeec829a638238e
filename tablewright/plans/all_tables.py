"""Loading every table in one go, with an account of where each input row went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans import books, music, offers, passengers, products
from tablewright.session import new_run_dir
from tablewright.sources import SnapshotStore
from tablewright.tables import read_table

# Each stored table and the raw one it is loaded from.
SOURCES = {
    "books": "books", "books_prices": "book_offers", "music_data": "tracks", "products": "products",
    "updates": "product_changes", "train": "passengers", "test": "passengers_test",
    "gender_submission": "gender_submission",
}
INPUT, STORED, REJECTED, REPEATED = "input", "stored", "rejected", "repeated"


def load_all(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Load the ``raw`` tables (by name) into stored ones under ``root`` and account for every row.

    Returns, per stored table, how many rows its source has and how many were stored, kept out by the
    load's rules, or repeated another row exactly; the last three add up to the first.  All four are
    counted on their own, in the tables as committed."""
    books.load_and_report(spark, raw["books"], root)
    offers.load_and_report(spark, raw["book_offers"], raw["books"], root)
    music.load_and_report(spark, raw["tracks"], root)
    products.apply_feed(spark, raw["products"], raw["product_changes"], root)
    passengers.load_and_report(spark, raw["passengers"], raw["passengers_test"], raw["gender_submission"], root)

    store = SnapshotStore(spark, root)
    rejects = {
        "books_prices": ["offers_quarantine"], "music_data": ["music_rejects"],
        "updates": ["unmatched_changes", "bad_changes"],
    }
    rows = F.count(F.lit(1))
    counts = [(table, INPUT, raw[source].agg(rows)) for table, source in SOURCES.items()]
    counts += [(table, STORED, store.read(table).agg(rows)) for table in SOURCES]
    counts += [(table, REJECTED, store.read(name).agg(rows)) for table, names in rejects.items() for name in names]
    counts.append(("train", REJECTED, store.read("train_quarantine").distinct().agg(rows)))
    copies = raw["passengers"].groupBy(*raw["passengers"].columns).agg((rows - 1).alias("surplus"))
    counts.append(("train", REPEATED, copies.agg(F.coalesce(F.sum("surplus"), F.lit(0)))))
    every = [df.toDF("n").select(F.lit(t).alias("table_name"), F.lit(what).alias("what"), "n") for t, what, df in counts]
    total = lambda what: F.sum(F.when(F.col("what") == what, F.col("n")).otherwise(0)).alias(f"{what}_rows")
    return reduce(DataFrame.unionByName, every).groupBy("table_name").agg(*map(total, (INPUT, STORED, REJECTED, REPEATED)))


def all_tables_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = {source: read_table(spark, base_dir, source) for source in SOURCES.values()}
    raw |= {
        "products": products.catalogue(spark, base_dir), "product_changes": products.feed(spark, base_dir),
        "passengers": passengers.raw_training(spark, base_dir),
        "passengers_test": passengers.passengers_test_table(spark, base_dir),
        "gender_submission": passengers.baseline(spark, base_dir),
    }
    return load_all(spark, raw, new_run_dir(spark, "all-tables"))


# The same account from the raw tables alone (DuckDB dialect), for the tests.
ALL_TABLES_LOAD_AUDIT_SQL = f"""
WITH counted AS (
    SELECT 'books' AS table_name, (SELECT COUNT(*) FROM books) AS input_rows, 0 AS rejected_rows, 0 AS repeated_rows
    UNION ALL SELECT 'books_prices', (SELECT COUNT(*) FROM book_offers),
        (SELECT COUNT(*) FROM ({offers.BOOK_OFFERS_BAD_DATES_SQL})), 0
    UNION ALL SELECT 'music_data', (SELECT COUNT(*) FROM tracks),
        (SELECT COUNT(*) FROM ({music.TRACKS_REJECTED_RECORDS_SQL})), 0
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), 0, 0
    UNION ALL SELECT 'updates', (SELECT COUNT(*) FROM product_changes),
        (SELECT COUNT(*) FROM product_changes) - (SELECT COUNT(*) FROM ({products.FEED_AUDIT_LOG_SQL})), 0
    UNION ALL SELECT 'train', (SELECT COUNT(*) FROM passengers),
        (SELECT COALESCE(SUM(n), 0) FROM (
            SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM passengers) GROUP BY passenger_id HAVING COUNT(*) > 1)),
        (SELECT COUNT(*) FROM passengers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM passengers))
    UNION ALL SELECT 'test', (SELECT COUNT(*) FROM passengers_test), 0, 0
    UNION ALL SELECT 'gender_submission', (SELECT COUNT(*) FROM gender_submission), 0, 0
)
SELECT table_name, input_rows, CAST(input_rows - rejected_rows - repeated_rows AS BIGINT) AS stored_rows,
       CAST(rejected_rows AS BIGINT) AS rejected_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM counted
"""
