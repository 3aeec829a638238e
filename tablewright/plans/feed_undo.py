"""Taking a wrongly delivered stretch of the change feed back out of the stored product state.

Added amounts are taken off again.  An availability flag was overwritten, not added to, so it goes back to
what the latest change outside the stretch set, or to the catalogue's value.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import number_rows
from tablewright.operators.feed import APPLIED, DELTA_TYPE, apply_effects, classified_changes
from tablewright.plans.products import (
    FEED_CLASSIFIED_SQL,
    UPDATED_ROWS_SCHEMA,
    apply_feed,
    catalogue,
    feed,
    stored_state,
)
from tablewright.session import new_run_dir
from tablewright.sources import REPLACE, SnapshotStore
from tablewright.tables import DECLARED


def corrections(products: DataFrame, changes: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """Per product hit by the stretch: the amounts that undo it and the availability without it.

    One aggregate combined before its shuffle, so a product with a large share of the feed stays cheap.
    An amount is 0 where the product's own value is NULL, as adding to that had no effect."""
    inside = F.col("seq").between(first_seq, last_seq)
    flag_seq = F.when(~inside & F.col("available_value").isNotNull(), F.col("seq"))
    per_product = classified_changes(changes, products).where(F.col("outcome") == APPLIED).groupBy("product_id").agg(
        F.count_if(inside).alias("hits"),
        F.sum(F.when(inside, F.col("price_amount"))).alias("price_sum"),
        F.sum(F.when(inside, F.col("quantity_amount"))).alias("quantity_sum"),
        F.max_by("available_value", flag_seq).alias("flag"),
    ).where("hits > 0")

    def taken_off(total: str, own: str, kind: str) -> F.Column:
        return F.when(F.col(own).isNotNull() & F.col(total).isNotNull(), -F.col(total)).otherwise(0).cast(kind)

    return per_product.join(products.withColumnRenamed("id", "product_id"), "product_id").select(
        "product_id",
        taken_off("price_sum", "price", DELTA_TYPE).alias("price_delta"),
        taken_off("quantity_sum", "quantity", "bigint").alias("quantity_delta"),
        F.coalesce("flag", "is_available").alias("is_available"),
    )


def undo_stretch(
    spark: SparkSession, products: DataFrame, changes: DataFrame, root: str, first_seq: int, last_seq: int
) -> DataFrame:
    """Undo the applied changes from ``first_seq`` to ``last_seq`` in the product state under ``root``.

    The corrected state and a note of the stretch are committed together, so a run that stops midway
    changes nothing.  Changes undone before, by the same stretch or one that overlaps it, stay undone and
    are not taken off again; the feed goes on as before.  Returns the corrections made, one row a product."""
    store = SnapshotStore(spark, root, DECLARED)
    through = store.progress("applied_through_seq").get("applied_through_seq")
    standing = changes.where(F.col("seq") <= F.lit(through))
    for stretch in {meta for *_, meta in store.records() if meta and "undone" in json.loads(meta)}:
        standing = standing.where(~F.col("seq").between(*json.loads(stretch)["undone"]))
    made = spark.read.parquet(store.stage("feed_corrections", corrections(products, standing, first_seq, last_seq)))
    right = made.select(F.col("product_id").alias("id"), F.struct("is_available").alias("right"))
    state = stored_state(store, products).join(right, "id", "left").withColumn(
        "is_available", F.when(F.col("right").isNotNull(), F.col("right.is_available")).otherwise(F.col("is_available"))
    )
    effects = made.select(
        "product_id", "price_delta", "quantity_delta",
        F.lit(None).cast("boolean").alias("last_available"), F.lit(1).alias("changes"),
    )
    staged = store.stage_all({
        "products": apply_effects(state, effects), "product_updates": spark.createDataFrame([], UPDATED_ROWS_SCHEMA),
    })
    store.commit({table: (REPLACE, path) for table, path in staged.items()}, {"undone": [first_seq, last_seq]})
    return made


def products_feed_undo(
    spark: SparkSession, base_dir: str, first_seq: int | None = None, last_seq: int | None = None
) -> DataFrame:
    """Apply the whole feed, then undo a stretch of it: by default its middle fifth."""
    products, changes, root = catalogue(spark, base_dir), feed(spark, base_dir), new_run_dir(spark, "feed-undo")
    apply_feed(spark, products, changes, root)
    if first_seq is None or last_seq is None:
        numbered, total = number_rows(changes.select("seq"), ["seq"], id_col="n"), changes.count()
        middle = numbered.where((5 * F.col("n") > 2 * total) & (5 * F.col("n") <= 3 * total))
        first_seq, last_seq = middle.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(-1))).first()
    return undo_stretch(spark, products, changes, root, first_seq, last_seq)


# The corrections from the raw tables alone (DuckDB dialect), for the tests.
PRODUCTS_FEED_UNDO_SQL = f"""
WITH numbered AS (
    SELECT seq, 5 * ROW_NUMBER() OVER (ORDER BY seq) AS n5, COUNT(*) OVER () AS total FROM product_changes
), applied AS (
    SELECT c.*, n5 > 2 * total AND n5 <= 3 * total AS wrong
    FROM ({FEED_CLASSIFIED_SQL}) c JOIN numbered USING (seq) WHERE outcome = 'applied'
), sums AS (
    SELECT product_id, SUM(price_amount) FILTER (WHERE wrong) AS price_sum,
           SUM(quantity_amount) FILTER (WHERE wrong) AS quantity_sum,
           arg_max(available_value, seq) FILTER (WHERE NOT wrong AND method = 'available') AS flag
    FROM applied GROUP BY product_id HAVING bool_or(wrong)
)
SELECT product_id, CAST(CASE WHEN price IS NULL THEN 0 ELSE COALESCE(-price_sum, 0) END AS DECIMAL(38,15)) AS price_delta,
       CAST(CASE WHEN quantity IS NULL THEN 0 ELSE COALESCE(-quantity_sum, 0) END AS BIGINT) AS quantity_delta,
       COALESCE(flag, is_available) AS is_available
FROM sums JOIN products ON id = product_id
"""
