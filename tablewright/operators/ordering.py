"""Order-dependent operators that stay distributed.

A plain ``row_number()`` or ``lag()`` over a window with no ``partitionBy`` (or partitioned by a
key that one value dominates) sends every row through one task.  The operators here keep the
same results while spreading the work:

* ``number_rows`` numbers rows 1..N in a total order using range partitioning and per-partition
  offsets, so no task holds more than its range.
* ``previous_row`` pairs each row with the one just before it inside a group by joining on
  consecutive numbers: a join on a unique key, immune to hot groups.
* ``max_of_preceding`` computes a max over the n rows before each row in blocks of rows, each
  block carrying the last n rows of the block before it.
* ``top_n_per_group`` ranks within salted sub-groups first, so a hot group never lands in one
  task, then ranks the few survivors per group.
* ``running_totals`` adds per-group running sums and maxima: each range partition aggregates its
  own rows, and a group that spans partitions gets its earlier partitions' totals carried in.
* ``lower_median`` finds the exact lower median from an approximate band and one count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import ensure_checkpoint_dir

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    id_col: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order, no gaps.

    The order must be total (end it with a unique column).  Rows are range-partitioned on the
    order, sorted within each partition and numbered locally; the count of each partition (one
    small row per partition, broadcast) gives its offset.  The partitioned rows are
    checkpointed to the shared folder first, so the counts and the numbered rows come from one
    fixed partitioning even when a lost task is recomputed."""
    ensure_checkpoint_dir(df.sparkSession)
    order = _cols(order_by)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    frozen = (
        ranged.sortWithinPartitions(*order)
        .withColumn("__nr_part", F.spark_partition_id())
        .withColumn("__nr_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = frozen.groupBy("__nr_part").agg(
        F.count(F.lit(1)).alias("__nr_n"), F.min("__nr_pos").alias("__nr_first")
    )
    # One row per partition: a window without partitionBy is bounded by the partition count.
    running = Window.orderBy("__nr_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "__nr_part", "__nr_first", (F.sum("__nr_n").over(running) - F.col("__nr_n")).alias("__nr_before")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        frozen.join(F.broadcast(offsets), "__nr_part")
        .withColumn(id_col, (first + F.col("__nr_before") + F.col("__nr_pos") - F.col("__nr_first")).cast("bigint"))
        .drop("__nr_part", "__nr_pos", "__nr_first", "__nr_before")
    )


def previous_row(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnLike],
    value_cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: the value on the row just before, in the group.

    Equivalent to ``lag(c) over (partition by group order by ...)`` but numbered globally by
    (group, order) and joined on ``n - 1 = n``; NULL for the first row of each group."""
    numbered = number_rows(df, [F.col(group_col), *_cols(order_by)], id_col="_n")
    before = numbered.select(
        (F.col("_n") + 1).alias("_n"),
        F.col(group_col).alias("_prev_group"),
        *[F.col(c).alias(f"_prev_{c}") for c in value_cols],
    )
    joined = numbered.join(before, "_n", "left")
    same = F.col("_prev_group") == F.col(group_col)
    for c in value_cols:
        joined = joined.withColumn(prefix + c, F.when(same, F.col(f"_prev_{c}")))
    return joined.drop("_n", "_prev_group", *[f"_prev_{c}" for c in value_cols])


def max_of_preceding(
    df: DataFrame,
    position_col: str,
    value_col: str,
    n: int,
    out_col: str,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over the ``n`` rows before each row.

    ``position_col`` must number the rows 1..N without gaps (see ``number_rows``).  Rows are
    cut into blocks of ``block_rows``; the last ``n`` rows of each block are copied into the
    next one as context, so every window frame lies inside one block partition."""
    size = max(block_rows, n)
    pos = F.col(position_col) - 1
    block = F.floor(pos / size)
    own = df.withColumn("_block", block).withColumn("_context", F.lit(False))
    carried = (
        df.where(F.pmod(pos, F.lit(size)) >= size - n)
        .withColumn("_block", block + 1)
        .withColumn("_context", F.lit(True))
    )
    frame = Window.partitionBy("_block").orderBy(position_col).rowsBetween(-n, -1)
    return (
        own.unionByName(carried)
        .withColumn(out_col, F.max(value_col).over(frame))
        .where(~F.col("_context"))
        .drop("_block", "_context")
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order, numbered in ``rank_col``.

    Rows are first ranked inside sub-groups (group, hash of ``salt_col`` mod ``salts``) and cut to
    ``n`` each; the final rank runs over at most ``n * salts`` rows per group.  The order must
    be total so ties cannot make the two steps disagree."""
    order = _cols(order_by)
    salt = F.pmod(F.hash(F.col(salt_col) if salt_col else F.monotonically_increasing_id()), F.lit(salts))
    local = Window.partitionBy(group_col, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= n)
        .drop("_local", "_salt")
    )
    final = Window.partitionBy(group_col).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)


def running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnLike],
    totals: dict[str, tuple[str, str]],
) -> DataFrame:
    """Add per-group running aggregates up to and including each row, in ``order_by`` order.

    ``totals`` maps an output column to ``("sum" | "max", input column)``; NULL inputs are
    skipped.  Rows are range-partitioned on (group, order), so a group holding a large share of
    the rows spans several partitions instead of filling one task.  Each partition aggregates its
    own slice of every group; one small table of (partition, group) totals - at most one row per
    group per partition it touches - carries in the totals of the group's earlier slices."""
    ensure_checkpoint_dir(df.sparkSession)
    order = _cols(order_by)
    keys = [F.col(group_col), *order]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__rt_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    agg = {"sum": F.sum, "max": F.max}
    local = Window.partitionBy("__rt_part", group_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_slice = ranged.groupBy("__rt_part", group_col).agg(
        *[agg[kind](c).alias(f"__rt_slice_{out}") for out, (kind, c) in totals.items()]
    )
    earlier = Window.partitionBy(group_col).orderBy("__rt_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_slice.select(
        "__rt_part", group_col,
        *[agg[kind](f"__rt_slice_{out}").over(earlier).alias(f"__rt_carry_{out}")
          for out, (kind, _) in totals.items()],
    )
    out_df = ranged
    for out, (kind, c) in totals.items():
        out_df = out_df.withColumn(f"__rt_local_{out}", agg[kind](c).over(local))
    out_df = out_df.join(carried, ["__rt_part", group_col], "left")
    for out, (kind, c) in totals.items():
        mine, carry = F.col(f"__rt_local_{out}"), F.col(f"__rt_carry_{out}")
        if kind == "max":
            combined = F.greatest(mine, carry)
        else:
            combined = _add_exact(mine, carry, out_df.schema[f"__rt_local_{out}"].dataType)
        out_df = out_df.withColumn(
            out, F.when(mine.isNull(), carry).when(carry.isNull(), mine).otherwise(combined)
        )
    helpers = [f"__rt_{k}_{out}" for out in totals for k in ("local", "carry")]
    return out_df.drop("__rt_part", *helpers)


def _add_exact(a: Column, b: Column, data_type: T.DataType) -> Column:
    """a + b without Spark dropping decimal digits when both are DECIMAL(38, s)."""
    if isinstance(data_type, T.DecimalType) and data_type.precision >= 38:
        narrow = f"decimal(37,{data_type.scale})"
        return (a.cast(narrow) + b.cast(narrow)).cast(data_type)
    return a + b


def lower_median(df: DataFrame, col: str):
    """The exact lower median (value of rank ceil(n / 2)) of the non-NULL values of ``col``.

    An approximate quantile sketch (rank error at most n / 10000) brackets the median in a thin
    band of values; one count finds the rows below the band, and only the band is numbered
    exactly.  Returns a Python scalar, or None when there is no value."""
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    row = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [0.49, 0.51], 10000).alias("q"),
        F.min("_v").alias("lo"),
        F.max("_v").alias("hi"),
    ).first()
    if not row["n"]:
        return None
    target = (row["n"] + 1) // 2
    for lo, hi in ((row["q"][0], row["q"][1]), (row["lo"], row["hi"])):
        below = values.where(F.col("_v") < lo).count()
        band = values.where((F.col("_v") >= lo) & (F.col("_v") <= hi))
        inside = band.count()
        if below < target <= below + inside:
            ranked = number_rows(band, ["_v"], id_col="_r")
            return ranked.where(F.col("_r") == target - below).first()["_v"]
    raise AssertionError("median band did not contain the median rank")
