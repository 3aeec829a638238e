"""Ordered change feed applied to a catalogue, as grouped aggregates instead of a row loop.

A change names a product (matched case-insensitively), a method and a text parameter:

* ``price_abs`` adds a signed decimal amount to the price (no floor);
* ``quantity_add`` / ``quantity_sub`` add / subtract an integer from the quantity (no floor);
* ``available`` overwrites the availability flag - the change with the highest ``seq`` wins;
* any other method is logged but has no effect.

Additions commute and only ``available`` depends on order, so the whole feed (or any slice of
it) reduces to one row of net effects per product: sums of the amounts and the flag of the
latest ``available`` change.  That reduction is a map-side-combined aggregate, so a product
that receives a large share of the feed is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import BOOLEAN_FALSE_WORDS, BOOLEAN_TRUE_WORDS, name_key, strip_space
from tablewright.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from tablewright.operators.ordering import number_rows

KNOWN_METHODS = ("price_abs", "quantity_add", "quantity_sub", "available")
MAX_METHOD_CHARS = 50
MAX_PARAM_CHARS = 255
PRICE_TYPE = "decimal(27,15)"
DELTA_TYPE = "decimal(38,15)"
# Operands are narrowed to this before an addition: two DECIMAL(38,15) (or one with a
# DECIMAL(27,15)) would overflow precision 38 and make Spark drop a decimal digit.
ADD_TYPE = "decimal(37,15)"

# Outcomes of a change.
UNMATCHED, BAD, NO_EFFECT, APPLIED = "unmatched", "bad", "no_effect", "applied"


def name_index(products: DataFrame) -> DataFrame:
    """One row per lower-cased product name: ``name_key`` and ``product_id``, its lowest id."""
    return (
        products.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("name_key"))
        .agg(F.min("id").alias("product_id"))
    )


def resolve(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` to each change: the lowest id whose lower-cased name equals its own.

    The index has one row per name key, so the join fans nothing out; a NULL name matches
    nothing.  The planner broadcasts the index when its measured size allows; otherwise the index,
    rebalanced first, has a shuffle for this join alone, and adaptive execution can split a hot key."""
    return changes.withColumn("name_key", name_key("name")).join(
        name_index(products).hint("rebalance"), "name_key", "left"
    )


def classify(resolved: DataFrame) -> DataFrame:
    """Parse parameters inside their method's branch and give every change an ``outcome``.

    Adds ``price_amount``, ``quantity_amount`` (signed: subtraction negated), ``available_value``,
    ``reason`` (``too_long`` / ``unparseable`` / NULL) and ``outcome``."""
    method, param = F.col("method"), F.col("param")
    # The stripped parameter is computed once in its own projection and reused by every parser.
    resolved = resolved.withColumn("_param_text", strip_space(param))
    text = F.col("_param_text")
    known = F.coalesce(method.isin(*KNOWN_METHODS), F.lit(False))
    price_amount = F.when(
        (method == "price_abs") & text.rlike(DECIMAL_PATTERN), text.try_cast(DELTA_TYPE)
    )
    # +1 / -1 for the two quantity methods, NULL otherwise; the integer is parsed only once.
    sign = F.when(method == "quantity_add", F.lit(1)).when(method == "quantity_sub", F.lit(-1))
    quantity_amount = F.when(
        sign.isNotNull() & text.rlike(INTEGER_PATTERN), text.try_cast("int").cast("bigint") * sign
    )
    word = F.lower(text)
    available_value = F.when(
        method == "available",
        F.when(word.isin(*BOOLEAN_TRUE_WORDS), F.lit(True)).when(
            word.isin(*BOOLEAN_FALSE_WORDS), F.lit(False)
        ),
    )
    # Each parsed value is non-NULL only for its own method, so a known method parsed when
    # any of them is set.  Kept flat because filters on the outcome repeat it inline.
    parsed = (
        ~known
        | price_amount.isNotNull()
        | quantity_amount.isNotNull()
        | available_value.isNotNull()
    )
    unparseable = ~parsed
    too_long = (F.char_length(param) > MAX_PARAM_CHARS) | (
        F.char_length(method) > MAX_METHOD_CHARS
    )
    reason = F.when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")).when(
        unparseable, F.lit("unparseable")
    )
    outcome = (
        F.when(F.col("product_id").isNull(), F.lit(UNMATCHED))
        .when(reason.isNotNull(), F.lit(BAD))
        .when(known, F.lit(APPLIED))
        .otherwise(F.lit(NO_EFFECT))
    )
    return (
        resolved.withColumn("price_amount", price_amount)
        .withColumn("quantity_amount", quantity_amount)
        .withColumn("available_value", available_value)
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .drop("_param_text")
    )


def classified_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve and classify a feed against a catalogue."""
    return classify(resolve(changes, products))


def net_effects(classified: DataFrame, target: str = "product_id") -> DataFrame:
    """Per target product: price delta, quantity delta, latest availability and change count.

    Only applied changes (matched, known method, good parameter) count.  ``available_seq`` is
    the seq of the latest ``available`` change, so effects of consecutive feed slices can be
    merged later in either order."""
    applied = classified.where(F.col("outcome") == APPLIED)
    # max_by keeps fixed-width buffers, so the aggregate stays a hash aggregate (no sort).
    available_seq = F.when(F.col("method") == "available", F.col("seq"))
    return applied.groupBy(target).agg(
        F.coalesce(F.sum("price_amount"), F.lit(0).cast(DELTA_TYPE)).cast(DELTA_TYPE).alias("price_delta"),
        F.coalesce(F.sum("quantity_amount"), F.lit(0)).cast("bigint").alias("quantity_delta"),
        F.max_by("available_value", available_seq).alias("last_available"),
        F.max(available_seq).alias("available_seq"),
        F.count(F.lit(1)).alias("changes"),
    )


def apply_effects(state: DataFrame, effects: DataFrame) -> DataFrame:
    """New product state: each product plus its effects; untouched products stay as they are.

    NULL price or quantity stays NULL.  Price and quantity are cast back to their declared
    types so later products of the two keep all 15 decimals.  A quantity beyond the INT range stops
    the job with an error that names the product."""
    e = effects.withColumnRenamed("product_id", "id")
    joined = state.join(e, "id", "left")
    touched = F.col("changes").isNotNull()
    return joined.select(
        "id",
        "name",
        F.when(touched, (F.col("price") + F.col("price_delta").cast(ADD_TYPE)).cast(PRICE_TYPE))
        .otherwise(F.col("price"))
        .alias("price"),
        F.when(touched, _as_int(F.col("quantity") + F.col("quantity_delta"), F.col("id")))
        .otherwise(F.col("quantity"))
        .alias("quantity"),
        "from_city",
        F.coalesce(F.col("last_available"), F.col("is_available")).alias("is_available"),
        "views",
    )


def _as_int(quantity: Column, product_id: Column) -> Column:
    """A BIGINT quantity as INT; one out of range is an error that tells whose it is."""
    fits = quantity.isNull() | quantity.between(-(1 << 31), (1 << 31) - 1)
    text = F.concat(F.lit("quantity of product "), product_id, F.lit(" exceeds the INT range: "), quantity)
    return F.when(fits, quantity.try_cast("int")).otherwise(F.raise_error(text).cast("int"))


def audit_log(classified: DataFrame, start: int | Column = 1) -> DataFrame:
    """The audit log: every matched change that is not bad, numbered by seq from ``start``."""
    logged = classified.where(F.col("outcome").isin(APPLIED, NO_EFFECT)).select(
        "seq", "product_id", F.col("method").alias("update_method"), F.col("param").alias("update_param")
    )
    return number_rows(logged, ["seq"], id_col="id", start=start).select(
        "id", "product_id", "update_method", "update_param", "seq"
    )


def rotate_targets(classified: DataFrame, products: DataFrame) -> DataFrame:
    """Re-target logged changes so a name's changes visit its products in turn.

    For a lower-cased name carried by n products, its k-th logged change (seq order) hits the
    product at position ((k - 1) mod n) + 1 in id order.  Positions come from gap-free global
    numbering by (name_key, seq) and (name_key, id) minus each name's first number, so a name
    with a huge share of the feed is still numbered by many tasks."""
    logged = classified.where(F.col("outcome").isin(APPLIED, NO_EFFECT))
    numbered = number_rows(logged, ["name_key", "seq"], id_col="_g")
    starts = numbered.groupBy("name_key").agg(F.min("_g").alias("_g0"))
    members = products.where(F.col("name").isNotNull()).select(
        "id", name_key("name").alias("name_key")
    )
    placed = number_rows(members, ["name_key", "id"], id_col="_p")
    per_name = placed.groupBy("name_key").agg(
        F.min("_p").alias("_p0"), F.count(F.lit(1)).alias("_members")
    )
    # A turn's product is looked up by its number, which no name shares: one join sees a hot name, not three.
    names = starts.join(per_name, "name_key")
    turn = F.col("_p0") + F.pmod(F.col("_g") - F.col("_g0"), F.col("_members"))
    turns = numbered.join(names, "name_key").withColumn("_p", turn)
    return (
        turns.join(placed.select("_p", F.col("id").alias("rotated_id")), "_p")
        .withColumn("product_id", F.col("rotated_id"))
        .drop("_g", "_g0", "_p", "_p0", "_members", "rotated_id")
    )


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the highest ``order_col`` per key, as one grouped aggregate (no window)."""
    others = [c for c in df.columns if c not in (key, order_col)]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best.*")


__all__ = [
    "APPLIED",
    "BAD",
    "KNOWN_METHODS",
    "NO_EFFECT",
    "UNMATCHED",
    "apply_effects",
    "audit_log",
    "classified_changes",
    "classify",
    "latest_per_key",
    "name_index",
    "net_effects",
    "resolve",
    "rotate_targets",
]
