"""Offers arriving as files or slices: MessagePack ingest, idempotent slice loads, compaction, and
another try at quarantined offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import parse_day_month_year, parse_year_month_day
from tablewright.operators import number_rows
from tablewright.plans.offers import STORED_OFFERS_SQL, raw_offers, split_offers
from tablewright.session import new_run_dir
from tablewright.sources import APPEND, REPLACE, SnapshotStore, folders_with_keys, read_msgpack_records
from tablewright.tables import DECLARED, OFFERS_SCHEMA

OFFER_KEYS = ["title", "price", "place", "date"]
QUARANTINE_SCHEMA = (
    "id BIGINT, title STRING, price DECIMAL(18,2), place STRING, date_text STRING, reason STRING"
)


def offers_from_msgpack(spark: SparkSession, path: str, glob: str = "*.msgpack") -> tuple[DataFrame, DataFrame]:
    """(offers, rejects) from MessagePack files, each one array of offer maps.

    A map is accepted when it has all four keys and a valid day.month.year ``date``; accepted
    maps are numbered 1, 2, ... in file-name order, then array order, with no gaps.  Prices
    (integers or floats) are rounded half away from zero to 2 decimals.  Rejects keep their
    file, position and reason and use no id."""
    records = read_msgpack_records(spark, path, OFFER_KEYS, glob)
    missing = F.filter(
        F.array(*[F.lit(k) for k in OFFER_KEYS]), lambda k: ~F.array_contains("present_keys", k)
    )
    parsed = records.withColumn("missing", missing).withColumn(
        "parsed_date", parse_day_month_year("date")
    )
    good = (F.size("missing") == 0) & F.col("parsed_date").isNotNull()
    accepted = parsed.where(good).select(
        "_file",
        "_pos",
        "title",
        F.col("price").cast("decimal(18,2)").alias("price"),
        "place",
        F.col("parsed_date").alias("date"),
    )
    offers = number_rows(accepted, ["_file", "_pos"], id_col="id").select(
        "id", "title", "price", "place", "date"
    )
    rejects = parsed.where(~good).select(
        "_file",
        "_pos",
        F.when(F.size("missing") > 0, F.concat(F.lit("missing keys: "), F.array_join("missing", ",")))
        .otherwise(F.lit("invalid date"))
        .alias("reason"),
    )
    return offers, rejects


def load_offer_slice(spark: SparkSession, root: str, raw_slice: DataFrame) -> None:
    """Append a slice of raw offers to the stored price table under ``root``, exactly once.

    Only ids not stored yet are appended (stored ids are read only from folders whose noted range
    meets the slice's), invalid dates go to the quarantine, and both appends commit together.  A
    slice loaded again adds nothing; a load that stopped before its commit left nothing
    visible, so loading the slice again completes it."""
    store = SnapshotStore(spark, root, DECLARED)
    stored, quarantined = split_offers(raw_slice)
    bounds = raw_slice.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return
    in_range = (F.col("id") >= bounds["lo"]) & (F.col("id") <= bounds["hi"])
    folders = [
        path for table in ("books_prices", "offers_quarantine") for path in folders_with_keys(store, table, *bounds)
    ]
    if folders:
        known = spark.read.schema("id BIGINT").parquet(*folders).where(in_range)
        stored, quarantined = (rows.join(known, "id", "left_anti") for rows in (stored, quarantined))
    staged = store.stage_all({"books_prices": stored, "offers_quarantine": quarantined})
    store.commit(
        {table: (APPEND, path) for table, path in staged.items()},
        {"last_slice_max_id": int(bounds["hi"]), "key_range": [int(b) for b in bounds]},
    )


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the quarantined offers under ``root`` whose date is a year-month-day one, under their own ids.

    They leave the quarantine in the commit that stores them, so every offer is always in exactly one of
    the two tables, and a replay that is repeated or stopped midway changes nothing more.  Returns all
    offers with their status: stored (by a load), replayed (by this or an earlier replay) or quarantined."""
    store = SnapshotStore(spark, root, DECLARED)
    waiting = store.read("offers_quarantine", QUARANTINE_SCHEMA).withColumn("date", parse_year_month_day("date_text"))
    if not waiting.where(F.col("date").isNotNull()).isEmpty():
        accepted = waiting.where(F.col("date").isNotNull()).select("id", "title", "price", "place", "date")
        staged = store.stage_all({
            "books_prices": accepted,
            "offers_replayed": accepted.select("id"),
            "offers_quarantine": waiting.where(F.col("date").isNull()).drop("date"),
        })
        modes = {"books_prices": APPEND, "offers_replayed": APPEND, "offers_quarantine": REPLACE}
        store.commit({table: (modes[table], path) for table, path in staged.items()})
    replayed = store.read("offers_replayed", "id BIGINT").withColumn("status", F.lit("replayed"))
    stored = store.read("books_prices", OFFERS_SCHEMA).join(replayed, "id", "left").fillna("stored", "status")
    left = store.read("offers_quarantine", QUARANTINE_SCHEMA).select(
        "id", "title", "price", "place", F.lit(None).cast("date").alias("date"), F.lit("quarantined").alias("status")
    )
    return stored.unionByName(left)


def offers_quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_run_dir(spark, "offers-replay")
    load_offer_slice(spark, root, raw_offers(spark, base_dir))
    return replay_quarantine(spark, root)


def compact_offer_tables(spark: SparkSession, root: str) -> None:
    """Rewrite the price table and the quarantine under ``root`` into few files and free the old ones.

    To be run when no job reads them.  Rows, and what later slices find stored, stay the same."""
    store = SnapshotStore(spark, root, DECLARED)
    for table in ("books_prices", "offers_quarantine"):
        if store.compact(table):
            store.remove_replaced(table)


# The state after the replay from the raw table alone (DuckDB dialect), for the tests.
OFFERS_QUARANTINE_REPLAY_SQL = f"""
SELECT o.id, o.title, o.price, o.place, COALESCE(s.date, o.second) AS date,
       CASE WHEN s.id IS NOT NULL THEN 'stored' WHEN o.second IS NOT NULL THEN 'replayed'
            ELSE 'quarantined' END AS status
FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(date_text AS DATE) END AS second FROM book_offers) o
LEFT JOIN ({STORED_OFFERS_SQL}) s ON s.id = o.id
"""
