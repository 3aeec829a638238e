"""Product catalogue and its ordered change feed: state, audit log, checks and reports.

The feed is resolved against the catalogue as loaded (each change hits the lowest id carrying
its name in any case), classified (unmatched / bad / no effect / applied) and reduced to net
effects per product; the new state is the catalogue left-joined with those effects.  Jobs that
store results write a new snapshot and its audit-log rows under one commit, so both become
visible together and a restarted job knows which changes are already applied.  The batched
job writes only the rows of changed products per slice and compacts now and then, so a small
slice never rewrites the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import exact_mean, name_key
from tablewright.operators import lower_median, overlong_text, running_totals
from tablewright.operators.feed import (
    APPLIED,
    BAD,
    NO_EFFECT,
    UNMATCHED,
    apply_effects,
    audit_log,
    classified_changes,
    latest_per_key,
    net_effects,
    rotate_targets,
)
from tablewright.session import ensure_checkpoint_dir, new_run_dir
from tablewright.sources import (
    APPEND,
    REPLACE,
    SnapshotStore,
    export_all,
    json_array_lines,
    read_csv_in_order,
    read_json_array_table,
)
from tablewright.tables import DECLARED, PRODUCT_COLUMNS, PRODUCTS_SCHEMA, read_table

MOST_VIEWED_K = 10
MOST_CHANGED_K = 10
STOCK_VALUE_FLOOR = 1000
HEAVY_SHARE = 0.01
TEXT_LIMITS = {"name": 255, "from_city": 255}
CHANGE_TEXT_LIMITS = {"method": 50, "param": 255}


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products as loaded, with the declared columns only (extra fields dropped)."""
    return read_table(spark, base_dir, "products").select(*PRODUCT_COLUMNS)


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_changes").select("seq", "name", "method", "param")


def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return classified_changes(feed(spark, base_dir), catalogue(spark, base_dir))


def state_after(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Product state after applying ``changes`` (resolved against ``products``)."""
    return apply_effects(products, net_effects(classified_changes(changes, products)))


def state_after_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_after(catalogue(spark, base_dir), feed(spark, base_dir))


# -- reports over a product state -----------------------------------------------------------


def most_viewed(state: DataFrame, k: int = MOST_VIEWED_K) -> DataFrame:
    """The k products with most views; an unknown (NULL) count sorts first, then by id."""
    return state.orderBy(F.col("views").desc_nulls_first(), "id").limit(k)


def price_by_quantity(state: DataFrame) -> DataFrame:
    """Per stock level (not shown): mean, min, max price and product count."""
    return state.groupBy("quantity").agg(
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("product_count"),
    ).drop("quantity")


def stock_summary(state: DataFrame) -> DataFrame:
    return state.agg(
        F.sum("quantity").cast("bigint").alias("sum_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        exact_mean("quantity").alias("avg_quantity"),
    )


def stock_value(state: DataFrame, floor: int = STOCK_VALUE_FLOOR) -> DataFrame:
    """Exact stock value (quantity x price, 15 decimals) per exact name, above ``floor``."""
    return (
        state.groupBy("name")
        .agg(F.sum(F.col("quantity") * F.col("price")).alias("total_value"))
        .where(F.col("total_value") > floor)
    )


def city_summary(state: DataFrame) -> DataFrame:
    return state.groupBy("from_city").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("is_available")).alias("available"),
        F.sum(F.col("quantity") * F.col("price")).alias("stock_value"),
    )


def duplicate_names(products: DataFrame) -> DataFrame:
    """Lower-cased names carried by several products, the id changes hit, and spellings."""
    return (
        products.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min("id").alias("first_id"),
            F.count_distinct("name").alias("spellings"),
        )
        .where(F.col("products") > 1)
    )


def overlong_values(products: DataFrame, changes: DataFrame) -> DataFrame:
    a = overlong_text(products, "products", "id", TEXT_LIMITS).withColumnRenamed("id", "row_id")
    b = overlong_text(changes, "product_changes", "seq", CHANGE_TEXT_LIMITS).withColumnRenamed(
        "seq", "row_id"
    )
    return a.unionByName(b)


def heavy_names(changes: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Lower-cased names with at least ``share`` of all feed rows, with their exact counts.

    An exact two-phase count (combined map-side, so a name with a large share is summed in
    every task before the shuffle); exact counts meet any error bound an estimate would."""
    total = changes.count()
    return (
        changes.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .where(F.col("changes") >= F.lit(share) * total)
    )


def most_changed(logged: DataFrame, products: DataFrame, k: int = MOST_CHANGED_K) -> DataFrame:
    top = (
        logged.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("changes"))
        .orderBy(F.col("changes").desc(), "product_id")
        .limit(k)
        .withColumnRenamed("product_id", "id")
    )
    named = products.select("id", "name").join(F.broadcast(top), "id").select("id", "name", "changes")
    return named.orderBy(F.col("changes").desc(), "id")


def change_history(products: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each applied change with the product's price, quantity and availability right after it.

    Running sums of the amounts and the running latest ``available`` seq are computed per
    product by ``running_totals`` (a product with a large share of the feed spans several
    tasks); the flag of that latest change is found by a join on (product, seq)."""
    applied = kinds.where(F.col("outcome") == APPLIED).select(
        "product_id", "seq", "method", "param", "price_amount", "quantity_amount",
        "available_value", F.when(F.col("method") == "available", F.col("seq")).alias("_avail_seq"),
    )
    running = running_totals(
        applied, "product_id", ["seq"],
        {"_price_sum": ("sum", "price_amount"), "_quantity_sum": ("sum", "quantity_amount"),
         "_latest_avail": ("max", "_avail_seq")},
    )
    flags = applied.where(F.col("_avail_seq").isNotNull()).select(
        "product_id", F.col("seq").alias("_latest_avail"), F.col("available_value").alias("_flag")
    )
    base = products.select(
        F.col("id").alias("product_id"), F.col("price").alias("_price0"),
        F.col("quantity").alias("_quantity0"), F.col("is_available").alias("_avail0"),
    )
    joined = running.join(flags, ["product_id", "_latest_avail"], "left").join(base, "product_id")
    return joined.select(
        "product_id", "seq", "method", "param",
        (F.col("_price0") + F.coalesce(F.col("_price_sum"), F.lit(0)).cast("decimal(37,15)"))
        .cast("decimal(27,15)").alias("price"),
        (F.col("_quantity0") + F.coalesce(F.col("_quantity_sum"), F.lit(0))).cast("int").alias("quantity"),
        F.coalesce(F.col("_flag"), F.col("_avail0")).alias("is_available"),
    )


def oversold(products: DataFrame, kinds: DataFrame) -> DataFrame:
    """Products whose stock fell below zero on the way: the first change that caused it, the lowest
    stock and the last one.  Products of unknown stock are left out."""
    moves = kinds.where((F.col("outcome") == APPLIED) & F.col("quantity_amount").isNotNull()).select(
        "product_id", "seq", "quantity_amount"
    )
    running = running_totals(moves, "product_id", ["seq"], {"moved": ("sum", "quantity_amount")})
    start = products.where(F.col("quantity").isNotNull()).select(F.col("id").alias("product_id"), "quantity")
    stock = running.join(start, "product_id").select(
        "product_id", "seq", (F.col("quantity") + F.col("moved")).cast("bigint").alias("stock")
    )
    return stock.groupBy("product_id").agg(
        F.min(F.when(F.col("stock") < 0, F.col("seq"))).alias("first_seq"),
        F.min("stock").alias("lowest_quantity"),
        F.max_by("stock", "seq").alias("final_quantity"),
    ).where(F.col("first_seq").isNotNull())


# -- jobs that store results ---------------------------------------------------------------


def apply_feed(spark: SparkSession, products: DataFrame, changes: DataFrame, root: str) -> dict[str, DataFrame]:
    """Apply a whole feed; commit the new state and the audit log together under ``root``.

    A later run applies only changes after the last one applied, to the stored state, and goes on
    numbering the log; names always resolve against ``products`` as loaded.  Runs of this job and of
    ``apply_feed_in_batches`` under one root continue each other in any order.
    Returns the committed ``products`` state and ``updates`` log, plus ``unmatched`` and ``bad``
    change reports and the four standard reports (also exported as JSON lines)."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root, DECLARED)
    done = store.progress("applied_through_seq")
    through, logged = done.get("applied_through_seq"), int(done.get("logged", 0))
    new = changes if through is None else changes.where(F.col("seq") > through)
    kinds = classified_changes(new, products).checkpoint(eager=True)
    state = apply_effects(stored_state(store, products), net_effects(kinds))
    log = audit_log(kinds, start=logged + 1)
    # The new state holds what batches changed before, so their rows are emptied with it.
    no_updates = spark.createDataFrame([], UPDATED_ROWS_SCHEMA)
    staged = store.stage_all({
        "products": state, "product_updates": no_updates, "updates": log, "unmatched_changes": unmatched(kinds),
        "bad_changes": bad(kinds),
    })
    modes = dict.fromkeys(staged, APPEND) | {"products": REPLACE, "product_updates": REPLACE}
    in_log = F.count_if(F.col("outcome").isin(APPLIED, NO_EFFECT))
    last_seq, newly_logged = kinds.agg(F.max("seq"), in_log).first()
    store.commit(
        {table: (modes[table], path) for table, path in staged.items()},
        {
            "applied_through_seq": max(int(last_seq or 0), through or 0),
            "logged": logged + newly_logged,
            "batches": int(done.get("batches", 0)),
        },
    )
    stored = store.read("products")
    reports = {
        "products_most_viewed": most_viewed(stored),
        "products_price_by_quantity": price_by_quantity(stored),
        "products_stock_summary": stock_summary(stored),
        "products_stock_value": stock_value(stored),
    }
    export_all(store, {name: json_array_lines(df) for name, df in reports.items()})
    return {
        "products": stored,
        "updates": store.read("updates"),
        "unmatched": store.read("unmatched_changes"),
        "bad": store.read("bad_changes"),
        **reports,
    }


def apply_feed_files(
    spark: SparkSession, catalogue_files: str, feed_files: str, root: str
) -> dict[str, DataFrame]:
    """``apply_feed`` from raw files: a catalogue of JSON arrays and a feed of semicolon files.

    Both are numbered in file-name order, then in their order within a file, so neither the number
    of files nor the way Spark splits them changes the result."""
    products = read_json_array_table(
        spark, catalogue_files, PRODUCTS_SCHEMA.replace("id BIGINT, ", ""),
        {"from_city": "fromCity", "is_available": "isAvailable"},
    )
    changes = read_csv_in_order(spark, feed_files, "name STRING, method STRING, param STRING", id_col="seq")
    return apply_feed(spark, products, changes, root)


UPDATED_ROWS_SCHEMA = PRODUCTS_SCHEMA + ", _batch BIGINT"


def stored_state(store: SnapshotStore, products: DataFrame) -> DataFrame:
    """The current product state in ``store``: the base snapshot (``products`` until one is
    stored) with each changed product replaced by its row from the latest batch."""
    has_base = bool(store.paths("products"))
    base = store.read("products", PRODUCTS_SCHEMA) if has_base else products
    updated = latest_per_key(store.read("product_updates", UPDATED_ROWS_SCHEMA), "id", "_batch")
    latest = updated.select(*PRODUCT_COLUMNS)
    return base.join(latest.select("id"), "id", "left_anti").unionByName(latest)


def apply_feed_in_batches(
    spark: SparkSession,
    products: DataFrame,
    changes: DataFrame,
    root: str,
    upper_bounds: list[int],
    compact_every: int = 10,
) -> DataFrame:
    """Merge the feed into the stored state one seq slice at a time; resumable.

    ``upper_bounds`` are ascending inclusive seq bounds of consecutive slices; changes beyond the
    last wait for a later run, which may cut the rest in any other way.  A slice writes only the new rows of the products it
    changed (merge on read, see ``stored_state``); every ``compact_every`` slices the whole state
    is written as a new base instead, so reads never scan a long history.  Each slice's rows and
    audit-log rows are committed together with the last seq applied, so a run that stops (even
    mid-write) resumes after the last committed slice and applies every change exactly once.
    Names always resolve against ``products`` as loaded."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, root, DECLARED)
    meta = store.progress("applied_through_seq")
    lower = meta.get("applied_through_seq")
    logged = int(meta.get("logged", 0))
    batches = int(meta.get("batches", 0))
    for upper in upper_bounds:
        if lower is not None and upper <= lower:
            continue
        batch = changes.where(F.col("seq") <= upper)
        if lower is not None:
            batch = batch.where(F.col("seq") > lower)
        kinds = classified_changes(batch, products).checkpoint(eager=True)
        effects = net_effects(kinds)
        state = stored_state(store, products)
        log_path = store.stage("updates", audit_log(kinds, start=logged + 1))
        new_logged = logged + spark.read.parquet(log_path).count()
        batches += 1
        if compact_every and batches % compact_every == 0:
            empty = spark.createDataFrame([], UPDATED_ROWS_SCHEMA)
            tables = {
                "products": (REPLACE, store.stage("products", apply_effects(state, effects))),
                "product_updates": (REPLACE, store.stage("product_updates", empty)),
            }
        else:
            touched = state.join(effects.select(F.col("product_id").alias("id")), "id", "left_semi")
            rows = apply_effects(touched, effects).withColumn("_batch", F.lit(batches).cast("bigint"))
            tables = {"product_updates": (APPEND, store.stage("product_updates", rows))}
        store.commit(
            {**tables, "updates": (APPEND, log_path)},
            {"applied_through_seq": upper, "logged": new_logged, "batches": batches},
        )
        logged, lower = new_logged, upper
    return stored_state(store, products)


def seq_cuts(changes: DataFrame, batches: int) -> list[int]:
    """Inclusive upper seq bounds cutting the feed into about ``batches`` slices."""
    probs = [i / batches for i in range(1, batches)]
    inner = changes.approxQuantile("seq", probs, 0.001) if probs else []
    top = _max_seq(changes)
    return sorted({int(v) for v in inner if v < top} | {top})


def _max_seq(changes: DataFrame) -> int:
    return int(changes.agg(F.max("seq")).first()[0] or 0)


def unmatched(kinds: DataFrame) -> DataFrame:
    return kinds.where(F.col("outcome") == UNMATCHED).select("seq", "name", "method", "param")


def bad(kinds: DataFrame) -> DataFrame:
    return kinds.where(F.col("outcome") == BAD).select("seq", "product_id", "method", "param", "reason")


# -- queries over a base folder -------------------------------------------------------------


def products_apply_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    out = apply_feed(spark, catalogue(spark, base_dir), feed(spark, base_dir), new_run_dir(spark, "products"))
    return out["products"]


def products_feed_in_batches(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    changes = feed(spark, base_dir)
    return apply_feed_in_batches(
        spark, catalogue(spark, base_dir), changes, new_run_dir(spark, "products-batches"),
        seq_cuts(changes, batches),
    )


def products_feed_restart(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Run the batched merge, stop it after half the slices, and resume it to the end."""
    products, changes = catalogue(spark, base_dir), feed(spark, base_dir)
    root, cuts = new_run_dir(spark, "products-restart"), seq_cuts(changes, batches)
    apply_feed_in_batches(spark, products, changes, root, cuts[: len(cuts) // 2])
    return apply_feed_in_batches(spark, products, changes, root, cuts)


def products_most_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_viewed(state_after_feed(spark, base_dir))


def products_price_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_by_quantity(state_after_feed(spark, base_dir))


def products_stock_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_summary(state_after_feed(spark, base_dir))


def products_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_value(state_after_feed(spark, base_dir))


def products_city_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_summary(state_after_feed(spark, base_dir))


def products_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_names(catalogue(spark, base_dir))


def products_overlong_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlong_values(catalogue(spark, base_dir), feed(spark, base_dir))


def products_most_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    logged = classified(spark, base_dir).where(F.col("outcome").isin(APPLIED, NO_EFFECT))
    return most_changed(logged, catalogue(spark, base_dir))


def products_state_as_of(spark: SparkSession, base_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """State after the changes with seq <= ``as_of_seq`` (default: the feed's lower median)."""
    changes = feed(spark, base_dir)
    if as_of_seq is None:
        as_of_seq = lower_median(changes, "seq")
    return state_after(catalogue(spark, base_dir), changes.where(F.col("seq") <= as_of_seq))


def products_feed_rotate_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    products = catalogue(spark, base_dir)
    rotated = rotate_targets(classified_changes(feed(spark, base_dir), products), products)
    return apply_effects(products, net_effects(rotated))


def products_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    products = catalogue(spark, base_dir)
    return change_history(products, classified_changes(feed(spark, base_dir), products))


def products_oversold(spark: SparkSession, base_dir: str) -> DataFrame:
    products = catalogue(spark, base_dir)
    return oversold(products, classified_changes(feed(spark, base_dir), products))


def feed_resolve_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return classified(spark, base_dir).select("seq", "product_id")


def feed_unmatched_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched(classified(spark, base_dir))


def feed_bad_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return bad(classified(spark, base_dir))


def feed_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_log(classified(spark, base_dir)).drop("seq")


def feed_net_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_effects(classified(spark, base_dir)).drop("available_seq")


def feed_changes_per_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return classified(spark, base_dir).groupBy("method", "outcome").agg(
        F.count(F.lit(1)).alias("changes")
    )


def feed_heavy_names_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_names(feed(spark, base_dir))


# -- the same results stated in SQL (DuckDB dialect) over the raw tables, for the tests -----

_TRUE = ", ".join(f"'{w}'" for w in ("true", "t", "tr", "tru", "yes", "ye", "y", "on", "1"))
_FALSE = ", ".join(f"'{w}'" for w in ("false", "f", "fa", "fal", "fals", "no", "n", "off", "of", "0"))
_KNOWN = "'price_abs', 'quantity_add', 'quantity_sub', 'available'"
FEED_CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN product_id IS NULL THEN 'unmatched' WHEN reason IS NOT NULL THEN 'bad'
               WHEN method IN ({_KNOWN}) THEN 'applied' ELSE 'no_effect' END AS outcome
FROM (
  SELECT *, CASE WHEN length(param) > 255 OR length(method) > 50 THEN 'too_long'
                 WHEN (method = 'price_abs' AND price_amount IS NULL)
                   OR (method IN ('quantity_add', 'quantity_sub') AND quantity_amount IS NULL)
                   OR (method = 'available' AND available_value IS NULL) THEN 'unparseable'
            END AS reason
  FROM (
    SELECT seq, name, method, param, product_id,
           CASE WHEN method = 'price_abs' AND regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(p AS DECIMAL(38,15)) END AS price_amount,
           CASE WHEN method = 'quantity_add' AND regexp_full_match(p, '[+-]?[0-9]+')
                THEN CAST(TRY_CAST(p AS INTEGER) AS BIGINT)
                WHEN method = 'quantity_sub' AND regexp_full_match(p, '[+-]?[0-9]+')
                THEN -CAST(TRY_CAST(p AS INTEGER) AS BIGINT) END AS quantity_amount,
           CASE WHEN method = 'available' THEN
                CASE WHEN lower(p) IN ({_TRUE}) THEN TRUE WHEN lower(p) IN ({_FALSE}) THEN FALSE END
           END AS available_value
    FROM (
      SELECT c.seq, c.name, c.method, c.param, i.product_id,
             regexp_replace(c.param, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g') AS p
      FROM product_changes c
      LEFT JOIN (SELECT lower(name) AS name_key, MIN(id) AS product_id FROM products
                 WHERE name IS NOT NULL GROUP BY 1) i
        ON lower(c.name) = i.name_key)))
"""


def _state_sql(classified_sql: str, target: str = "product_id") -> str:
    return f"""
SELECT p.id, p.name,
       CASE WHEN e.n IS NULL THEN p.price ELSE CAST(p.price + e.pd AS DECIMAL(27,15)) END AS price,
       CASE WHEN e.n IS NULL THEN p.quantity ELSE CAST(p.quantity + e.qd AS INTEGER) END AS quantity,
       p.from_city, COALESCE(e.av, p.is_available) AS is_available, p.views
FROM products p LEFT JOIN (
  SELECT {target} AS pid, COALESCE(SUM(price_amount), 0) AS pd,
         COALESCE(SUM(quantity_amount), 0) AS qd,
         arg_max(available_value, seq) FILTER (WHERE method = 'available') AS av, COUNT(*) AS n
  FROM ({classified_sql}) WHERE outcome = 'applied' GROUP BY {target}) e ON e.pid = p.id
"""


PRODUCT_STATE_SQL = _state_sql(FEED_CLASSIFIED_SQL)
PRODUCTS_APPLY_FEED_SQL = PRODUCT_STATE_SQL
PRODUCTS_FEED_IN_BATCHES_SQL = PRODUCT_STATE_SQL
PRODUCTS_FEED_RESTART_SQL = PRODUCT_STATE_SQL
PRODUCTS_MOST_VIEWED_SQL = f"""
SELECT * FROM ({PRODUCT_STATE_SQL}) ORDER BY views DESC NULLS FIRST, id LIMIT 10
"""
PRODUCTS_PRICE_BY_QUANTITY_SQL = f"""
SELECT CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price, MIN(price) AS min_price,
       MAX(price) AS max_price, COUNT(*) AS product_count
FROM ({PRODUCT_STATE_SQL}) GROUP BY quantity
"""
PRODUCTS_STOCK_SUMMARY_SQL = f"""
SELECT CAST(SUM(quantity) AS BIGINT) AS sum_quantity, MIN(quantity) AS min_quantity,
       MAX(quantity) AS max_quantity,
       CAST(SUM(quantity) AS DOUBLE) / COUNT(quantity) AS avg_quantity
FROM ({PRODUCT_STATE_SQL})
"""
PRODUCTS_STOCK_VALUE_SQL = f"""
SELECT name, SUM(quantity * price) AS total_value FROM ({PRODUCT_STATE_SQL})
GROUP BY name HAVING SUM(quantity * price) > 1000
"""
PRODUCTS_CITY_SUMMARY_SQL = f"""
SELECT from_city, COUNT(*) AS products, COUNT(*) FILTER (WHERE is_available) AS available,
       SUM(quantity * price) AS stock_value
FROM ({PRODUCT_STATE_SQL}) GROUP BY from_city
"""
PRODUCTS_DUPLICATE_NAMES_SQL = """
SELECT lower(name) AS name_key, COUNT(*) AS products, MIN(id) AS first_id,
       COUNT(DISTINCT name) AS spellings
FROM products WHERE name IS NOT NULL GROUP BY lower(name) HAVING COUNT(*) > 1
"""
PRODUCTS_OVERLONG_TEXT_SQL = """
SELECT 'products' AS table_name, id AS row_id, 'name' AS column_name,
       CAST(length(name) AS INTEGER) AS length
FROM products WHERE length(name) > 255
UNION ALL SELECT 'products', id, 'from_city', CAST(length(from_city) AS INTEGER) FROM products
WHERE length(from_city) > 255
UNION ALL SELECT 'product_changes', seq, 'method', CAST(length(method) AS INTEGER)
FROM product_changes WHERE length(method) > 50
UNION ALL SELECT 'product_changes', seq, 'param', CAST(length(param) AS INTEGER)
FROM product_changes WHERE length(param) > 255
"""
FEED_RESOLVE_NAMES_SQL = f"SELECT seq, product_id FROM ({FEED_CLASSIFIED_SQL})"
FEED_UNMATCHED_CHANGES_SQL = f"""
SELECT seq, name, method, param FROM ({FEED_CLASSIFIED_SQL}) WHERE outcome = 'unmatched'
"""
FEED_BAD_CHANGES_SQL = f"""
SELECT seq, product_id, method, param, reason FROM ({FEED_CLASSIFIED_SQL}) WHERE outcome = 'bad'
"""
FEED_AUDIT_LOG_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY seq) AS id, product_id, method AS update_method,
       param AS update_param
FROM ({FEED_CLASSIFIED_SQL}) WHERE outcome IN ('applied', 'no_effect')
"""
FEED_NET_EFFECT_SQL = f"""
SELECT product_id, CAST(COALESCE(SUM(price_amount), 0) AS DECIMAL(38,15)) AS price_delta,
       CAST(COALESCE(SUM(quantity_amount), 0) AS BIGINT) AS quantity_delta,
       arg_max(available_value, seq) FILTER (WHERE method = 'available') AS last_available,
       COUNT(*) AS changes
FROM ({FEED_CLASSIFIED_SQL}) WHERE outcome = 'applied' GROUP BY product_id
"""
FEED_CHANGES_PER_METHOD_SQL = f"""
SELECT method, outcome, COUNT(*) AS changes FROM ({FEED_CLASSIFIED_SQL}) GROUP BY method, outcome
"""
PRODUCTS_MOST_CHANGED_SQL = f"""
SELECT p.id, p.name, c.changes FROM products p JOIN (
  SELECT product_id, COUNT(*) AS changes FROM ({FEED_CLASSIFIED_SQL})
  WHERE outcome IN ('applied', 'no_effect') GROUP BY product_id
  ORDER BY changes DESC, product_id LIMIT 10) c ON c.product_id = p.id
"""
FEED_HEAVY_NAMES_APPROX_SQL = """
SELECT lower(name) AS name_key, COUNT(*) AS changes FROM product_changes
WHERE name IS NOT NULL GROUP BY lower(name)
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM product_changes)
"""
PRODUCTS_CHANGE_HISTORY_SQL = f"""
SELECT c.product_id, c.seq, c.method, c.param,
       CAST(p.price + COALESCE(SUM(c.price_amount) OVER w, 0) AS DECIMAL(27,15)) AS price,
       CAST(p.quantity + COALESCE(SUM(c.quantity_amount) OVER w, 0) AS INTEGER) AS quantity,
       COALESCE(LAST_VALUE(c.available_value IGNORE NULLS) OVER w, p.is_available) AS is_available
FROM ({FEED_CLASSIFIED_SQL}) c JOIN products p ON p.id = c.product_id
WHERE c.outcome = 'applied'
WINDOW w AS (PARTITION BY c.product_id ORDER BY c.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
PRODUCTS_OVERSOLD_SQL = f"""
SELECT product_id, MIN(seq) FILTER (WHERE stock < 0) AS first_seq,
       CAST(MIN(stock) AS BIGINT) AS lowest_quantity, CAST(arg_max(stock, seq) AS BIGINT) AS final_quantity
FROM (
  SELECT c.product_id, c.seq, p.quantity + SUM(c.quantity_amount) OVER (
           PARTITION BY c.product_id ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS stock
  FROM ({FEED_CLASSIFIED_SQL}) c JOIN products p ON p.id = c.product_id
  WHERE c.outcome = 'applied' AND c.quantity_amount IS NOT NULL AND p.quantity IS NOT NULL)
GROUP BY product_id HAVING MIN(stock) < 0
"""
_AS_OF_SQL = """
(SELECT seq FROM (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS r, COUNT(*) OVER () AS n
                  FROM product_changes) WHERE r = (n + 1) // 2)
"""
PRODUCTS_STATE_AS_OF_SQL = _state_sql(
    FEED_CLASSIFIED_SQL.replace(
        "FROM product_changes c", f"FROM (SELECT * FROM product_changes WHERE seq <= {_AS_OF_SQL}) c"
    )
)
_ROTATED_SQL = f"""
SELECT l.*, m.id AS rotated_id FROM (
  SELECT *, lower(name) AS name_key, ROW_NUMBER() OVER (PARTITION BY lower(name) ORDER BY seq) AS k
  FROM ({FEED_CLASSIFIED_SQL}) WHERE outcome IN ('applied', 'no_effect')) l
JOIN (SELECT id, lower(name) AS name_key,
             ROW_NUMBER() OVER (PARTITION BY lower(name) ORDER BY id) AS pos,
             COUNT(*) OVER (PARTITION BY lower(name)) AS members
      FROM products WHERE name IS NOT NULL) m
  ON m.name_key = l.name_key AND m.pos = ((l.k - 1) % m.members) + 1
"""
PRODUCTS_FEED_ROTATE_POLICY_SQL = _state_sql(_ROTATED_SQL, target="rotated_id")
