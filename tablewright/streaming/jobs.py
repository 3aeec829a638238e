"""Streaming jobs: track ingest, change feed and daily offer figures.

* ``ingest_tracks_stream`` numbers accepted records 1, 2, ... across micro-batches: each batch
  starts after the count committed by the batches before it.
* ``apply_feed_stream`` appends what each batch does to its products, and every few batches sums
  the table to one row per product.  Unmatched and bad changes are side outputs, committed with
  the batch that held them.
* ``daily_offer_figures_stream`` appends each batch's figures per (date, place), and every few batches
  merges the table to one row for each.  An offer arriving long after its date still counts in its
  own day.  No streaming state is kept, whose tasks would report to Spark's driver in every batch.
* ``new_lows_stream`` reports offers cheaper than all before them of their title.  It keeps the lowest
  price per title and commits it together with the offers a batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import name_key, parse_day_month_year
from tablewright.operators import number_rows, running_totals
from tablewright.operators.feed import (
    APPLIED,
    BAD,
    UNMATCHED,
    apply_effects,
    classify,
    name_index,
    net_effects,
)
from tablewright.plans.music import split_tracks
from tablewright.plans.offers import split_offers
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources import APPEND, REPLACE, SnapshotStore
from tablewright.tables import MUSIC_COLUMNS

EFFECTS_SCHEMA = (
    "product_id BIGINT, price_delta DECIMAL(38,15), quantity_delta BIGINT, "
    "last_available BOOLEAN, available_seq BIGINT, changes BIGINT"
)
SIDE_SCHEMA = (
    "seq BIGINT, name STRING, product_id BIGINT, method STRING, param STRING, outcome STRING, reason STRING"
)
DAILY_SCHEMA = (
    "date DATE, place STRING, offers BIGINT, priced BIGINT, _sum DECIMAL(28,2), "
    "min_price DECIMAL(18,2), max_price DECIMAL(18,2)"
)

LOWS_SCHEMA = "title STRING, low DECIMAL(18,2)"
NEW_LOWS_SCHEMA = "id BIGINT, title STRING, price DECIMAL(18,2), previous_low DECIMAL(18,2)"


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- tracks ---------------------------------------------------------------------------------


def ingest_tracks_stream(
    spark: SparkSession, source: str, schema: str, root: str, files_per_batch: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Load raw track files arriving in ``source`` (in record_id order) into the music table.

    Returns (music table, rejected records) as committed under ``root``."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = store.progress("batch_id")
        if meta.get("batch_id", -1) >= batch_id:
            return
        accepted, rejected = split_tracks(batch)
        before = int(meta.get("accepted", 0))
        numbered = number_rows(accepted, ["record_id"], id_col="id", start=before + 1)
        staged = store.stage_all({"music_data": numbered.select(*MUSIC_COLUMNS), "music_rejects": rejected})
        added = spark.read.parquet(staged["music_data"]).count()
        store.commit(
            {table: (APPEND, path) for table, path in staged.items()},
            {"batch_id": batch_id, "accepted": before + added},
        )

    _run(_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(handle), f"{root}/_checkpoint")
    return (
        store.read("music_data", "id BIGINT, artist STRING, song STRING, duration_ms INT, year INT, "
                   "tempo DECIMAL(18,3), genre STRING, energy DECIMAL(18,3), key INT, "
                   "loudness DECIMAL(18,3)"),
        store.read("music_rejects", "record_id BIGINT, source STRING, missing ARRAY<STRING>"),
    )


# -- change feed ----------------------------------------------------------------------------


def apply_feed_stream(
    spark: SparkSession,
    products: DataFrame,
    source: str,
    schema: str,
    root: str,
    files_per_batch: int = 1,
    compact_every: int = 20,
) -> dict[str, DataFrame]:
    """Apply change files arriving in ``source`` to the static catalogue ``products``.

    Returns the current ``products`` state and the ``unmatched`` and ``bad`` side outputs."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root)
    # Stored once, or every micro-batch would index the whole catalogue again.
    index = spark.read.schema(name_index(products).schema).parquet(store.stage("name_index", name_index(products)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.progress("batch_id").get("batch_id", -1) >= batch_id:
            return
        kinds = classify(batch.withColumn("name_key", name_key("name")).join(index, "name_key", "left"))
        effects, mode = net_effects(kinds), APPEND
        if compact_every and batch_id and batch_id % compact_every == 0:
            effects, mode = _summed(store.read("effects", EFFECTS_SCHEMA).unionByName(effects)), REPLACE
        side = kinds.where(F.col("outcome").isin(UNMATCHED, BAD)).select(
            "seq", "name", "product_id", "method", "param", "outcome", "reason"
        )
        staged = store.stage_all({"effects": effects, "side_outputs": side})
        store.commit(
            {"effects": (mode, staged["effects"]), "side_outputs": (APPEND, staged["side_outputs"])},
            {"batch_id": batch_id},
        )

    _run(_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(handle), f"{root}/_checkpoint")
    side_rows = store.read("side_outputs", SIDE_SCHEMA)
    return {
        "products": apply_effects(products, _summed(store.read("effects", EFFECTS_SCHEMA))),
        "unmatched": side_rows.where(F.col("outcome") == UNMATCHED).select("seq", "name", "method", "param"),
        "bad": side_rows.where(F.col("outcome") == BAD).select("seq", "product_id", "method", "param", "reason"),
    }


def _summed(effects: DataFrame) -> DataFrame:
    """The effects of several batches as one row per product."""
    return effects.groupBy("product_id").agg(
        F.sum("price_delta").cast("decimal(38,15)").alias("price_delta"),
        F.sum("quantity_delta").alias("quantity_delta"),
        F.max_by("last_available", "available_seq").alias("last_available"),
        F.max("available_seq").alias("available_seq"),
        F.sum("changes").alias("changes"),
    )


# -- offers ---------------------------------------------------------------------------------


def daily_offer_figures_stream(
    spark: SparkSession, source: str, schema: str, root: str, files_per_batch: int = 1,
    compact_every: int = 20,
) -> DataFrame:
    """Per (date, place) offer count and price figures from offer files arriving in ``source``.

    Offers with a missing or invalid date are left out; late offers count in their own date."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.progress("batch_id").get("batch_id", -1) >= batch_id:
            return
        offers = batch.withColumn("date", parse_day_month_year("date_text")).where(F.col("date").isNotNull())
        figures, mode = offers.groupBy("date", "place").agg(
            F.count(F.lit(1)).alias("offers"),
            F.count("price").alias("priced"),
            F.sum("price").cast("decimal(28,2)").alias("_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        ), APPEND
        if compact_every and batch_id and batch_id % compact_every == 0:
            figures, mode = _merged(store.read("daily", DAILY_SCHEMA).unionByName(figures)), REPLACE
        store.commit({"daily": (mode, store.stage("daily", figures))}, {"batch_id": batch_id})

    _run(_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(handle), f"{root}/_checkpoint")
    current = _merged(store.read("daily", DAILY_SCHEMA))
    return current.select(
        "date", "place", "offers", "priced",
        F.try_divide(F.col("_sum").cast("double"), F.col("priced")).alias("avg_price"),
        "min_price", "max_price",
    )


def _merged(figures: DataFrame) -> DataFrame:
    """The figures of several batches as one row per (date, place)."""
    return figures.groupBy("date", "place").agg(
        F.sum("offers").alias("offers"),
        F.sum("priced").alias("priced"),
        F.sum("_sum").cast("decimal(28,2)").alias("_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def new_lows(offers: DataFrame, lows: DataFrame) -> DataFrame:
    """The ``offers`` cheaper than every earlier one of their title and than its price in ``lows``.

    Only offers below the known low can count.  A running lowest price over them, computed in slices
    of (title, id), marks the offers that set it; those are few even for a title with many offers, and
    each one's predecessor gives ``previous_low``.  A title's very first offer is among them, with a
    NULL there: it starts the lows but undercuts nothing."""
    known = offers.join(lows, "title", "left").where("low IS NULL OR price < low")
    running = running_totals(
        known.withColumn("_fall", -F.col("price")), "title", ["id"], {"_fallen": ("max", "_fall")}
    )
    marks = running.groupBy("title", "_fallen").agg(F.min("id").alias("id"), F.max("low").alias("low"))
    before = Window.partitionBy("title").orderBy("id")
    return marks.withColumn("price", (-F.col("_fallen")).cast("decimal(18,2)")).select(
        "id", "title", "price", F.coalesce(F.lag("price").over(before), "low").alias("previous_low")
    )


def new_lows_stream(
    spark: SparkSession, source: str, schema: str, root: str, files_per_batch: int = 1, compact_every: int = 20
) -> DataFrame:
    """Offers that undercut all earlier ones of their title, from offer files arriving in id order.

    Offers without a valid date, a title or a price take no part.  A batch's reports and the lows it
    leaves are committed together, so the result is the same however the offers are cut into batches
    and wherever the job is stopped and started again."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.progress("batch_id").get("batch_id", -1) >= batch_id:
            return
        offers = split_offers(batch)[0].where("title IS NOT NULL AND price IS NOT NULL")
        lows = store.read("title_lows", LOWS_SCHEMA)
        lowest = lambda df: df.groupBy("title").agg(F.min("low").alias("low"))
        path = store.stage("low_marks", new_lows(offers.select("id", "title", "price"), lowest(lows)))
        marks = spark.read.schema(NEW_LOWS_SCHEMA).parquet(path)
        reached = lowest(marks.select("title", F.col("price").alias("low")))
        compact = compact_every and batch_id and batch_id % compact_every == 0
        rows, mode = (lowest(lows.unionByName(reached)), REPLACE) if compact else (reached, APPEND)
        store.commit(
            {"low_marks": (APPEND, path), "title_lows": (mode, store.stage("title_lows", rows))},
            {"batch_id": batch_id},
        )

    _run(_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(handle), f"{root}/_checkpoint")
    return store.read("low_marks", NEW_LOWS_SCHEMA).where("previous_low IS NOT NULL")
