"""The nearest rows of every row by a few numeric columns, exactly.

Rows at the same place are searched for once, whatever their number.  Places lie in a grid whose lines
are quantiles of each column, so cells hold about equally many.  A place is first compared with its own
and the adjoining cells; while a closer row could lie beyond them, twice as many cells in each direction
are searched, for these places alone.  Cells travel in blocks twice as wide as the search reaches, so what
lies around a place comes from two blocks along each column instead of every single cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import new_run_dir

PLACES_PER_CELL = 8
MOST_LINES = 2_000


def _lines(places: DataFrame, axes: list[str], count: int) -> dict[str, list[float]]:
    """Inner grid lines of each axis."""
    bins = min(MOST_LINES, max(1, round((count / PLACES_PER_CELL) ** (1 / len(axes)))))
    if bins == 1:
        return {a: [] for a in axes}
    shares = [i / bins for i in range(1, bins)]
    found = places.agg(*[F.percentile_approx(a, shares, 10_000).alias(a) for a in axes]).first()
    return {a: sorted(set(found[a])) for a in axes}


def _numbers(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<double>")


def nearest_rows(df: DataFrame, id_col: str, axes: Sequence[str], k: int) -> DataFrame:
    """``id``, ``rank`` from 1, ``neighbour_id`` and ``distance`` of the ``k`` rows nearest to each row.

    The distance is Euclidean, each column's difference divided by its standard deviation; a column
    that never varies is left out.  Rows with a NULL in one of ``axes`` take no part.  Of equally
    distant rows some are chosen.  With fewer than ``k`` other rows, all are returned."""
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "nearest-rows")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rows = df.select(F.col(id_col).alias("id"), *[F.col(a).cast("double").alias(a) for a in axes]).dropna()
    rows = stored(rows, "rows")
    spread = rows.agg(*[F.stddev_pop(a).alias(a) for a in axes]).first().asDict()
    axes = [a for a in axes if spread[a]]
    if not axes:  # all rows lie at one place
        axes, spread = ["_here"], {"_here": 1.0}
        rows = rows.withColumn("_here", F.lit(0.0))
    # k + 1 rows of a place are enough: one of them may be the row that asks.
    first = Window.partitionBy(*axes).orderBy("id")
    few = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
    places = stored(few.groupBy(*axes).agg(F.min("id").alias("place"), F.collect_list("id").alias("ids")), "places")
    lines = _lines(places, axes, places.count())
    cell = lambda a: F.size(F.filter(_numbers(lines[a]), lambda line: line <= F.col(a))).alias(f"cell_{a}")
    cells = [f"cell_{a}" for a in axes]
    placed = stored(places.select("*", *[cell(a) for a in axes]), "placed")
    other = placed.select("ids", *[F.col(c).alias(f"other_{c}") for c in (*axes, *cells)])
    blocks = [f"block_{a}" for a in axes]

    def in_blocks(places: DataFrame, cell: str, cells_wide: int, around: int) -> DataFrame:
        """One row per place and block that holds cells at most ``around`` away from its own."""
        for a in axes:
            low, high = F.greatest(F.col(f"{cell}_{a}") - around, F.lit(0)), F.least(F.col(f"{cell}_{a}") + around, F.lit(len(lines[a])))
            touched = F.sequence(F.floor(low / cells_wide), F.floor(high / cells_wide))
            places = places.withColumn(f"block_{a}", F.explode(touched))
        return places

    # A numbered repartition is kept as asked: adaptive execution would see few bytes here and leave all
    # comparisons to one task.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asking, reach, found = placed.select("place", *axes, *cells), 1, []
    while True:
        clear = F.least(*[_clearance(a, lines[a], reach, spread[a]) for a in axes], F.lit(float("inf")))
        # While all places ask, copies of the others go to each block near them, so a place finds its list in
        # one task.  Later few ask, and their copies are fewer.
        all_ask = reach == 1
        askers = in_blocks(asking.withColumn("clear", clear), "cell", 2 * reach, 0 if all_ask else reach)
        others = in_blocks(other, "other_cell", 2 * reach, reach if all_ask else 0)
        near = F.lit(True)
        for a in axes:
            near &= F.abs(F.col(f"cell_{a}") - F.col(f"other_cell_{a}")) <= reach
        distance = F.sqrt(sum(((F.col(a) - F.col(f"other_{a}")) / spread[a]) ** 2 for a in axes))
        everywhere = F.col("clear") == float("inf")
        # Rows beyond the clear distance never count: with too few nearer ones, the place asks again.
        met = (
            askers.repartition(width, *blocks).join(others.hint("merge"), blocks).where(near)
            .withColumn("distance", distance).where(everywhere | (F.col("distance") <= F.col("clear")))
            .select(*blocks, "place", everywhere.alias("everywhere"), "distance", F.explode("ids").alias("neighbour_id"))
        )
        one_place = [*blocks, "place"] if all_ask else ["place"]
        order = Window.partitionBy(*one_place).orderBy("distance", "neighbour_id")
        best = met.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
        lists = best.groupBy(*one_place).agg(
            F.array_sort(F.collect_list(F.struct("distance", "neighbour_id"))).alias("nearest"),
            F.max("everywhere").alias("everywhere"),
        )
        done = F.col("everywhere") | (F.size("nearest") > k)
        lists = stored(lists.select("place", "nearest", done.alias("done")), f"reach-{reach}")
        found.append(lists.where("done").select("place", "nearest"))
        left = lists.where("NOT done").select("place")
        if left.isEmpty():
            break
        asking, reach = asking.join(left, "place", "left_semi"), reach * 2

    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    # Every row takes the list of its place, without itself.
    of_row = rows.join(places.select("place", *axes), axes).select("id", "place").join(nearest, "place")
    others = F.slice(F.filter("nearest", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    return of_row.select("id", F.posexplode(others).alias("at", "near")).select(
        "id", (F.col("at") + 1).cast("int").alias("rank"), "near.neighbour_id", "near.distance"
    )


def _clearance(axis: str, lines: list[float], reach: int, spread: float) -> Column:
    """How far along ``axis`` a place is from the nearest row outside the cells searched."""
    at, value, all_lines = F.col(f"cell_{axis}"), F.col(axis), _numbers(lines)
    below = F.when(at - reach >= 1, value - F.get(all_lines, at - reach - 1))
    above = F.when(at + reach < len(lines), F.get(all_lines, at + reach) - value)
    return F.least(F.coalesce(below, F.lit(float("inf"))), F.coalesce(above, F.lit(float("inf")))) / spread
