"""Book list: load, standard reports, repeated rows and a genre/decade rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import exact_mean
from tablewright.operators import repeated_rows
from tablewright.session import new_run_dir
from tablewright.sources import (
    REPLACE,
    SnapshotStore,
    export_all,
    export_lines,
    json_array_lines,
    json_object_lines,
    read_lines,
)
from tablewright.tables import BOOK_COLUMNS, DECLARED, read_table

# Ties on pages are broken by every other column, so the report is one definite multiset.
SHORTEST_ORDER = ["pages", "isbn", "title", "author", "genre", "published_year", "rating", "views"]
SHORTEST_K = 18
RATING_FLOOR = 2.0
SUMMARY_NAMES = ["sum", "min", "max", "average"]


def books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed books table."""
    return read_table(spark, base_dir, "books").select(*BOOK_COLUMNS)


def shortest(df: DataFrame, k: int = SHORTEST_K) -> DataFrame:
    """The k rows with the fewest pages (NULL pages last), ties broken by the other columns."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in SHORTEST_ORDER]).limit(k)


def rated_shortest(df: DataFrame, k: int = SHORTEST_K, floor: float = RATING_FLOOR) -> DataFrame:
    """The k shortest among books rated strictly above ``floor`` (NULL ratings are out)."""
    return shortest(df.where(F.col("rating") > floor), k)


def page_summary(df: DataFrame) -> DataFrame:
    """Sum, min, max and exact mean of the non-NULL page counts, all as doubles."""
    return df.agg(
        F.sum("pages").cast("double").alias("sum_pages"),
        F.min("pages").cast("double").alias("min_pages"),
        F.max("pages").cast("double").alias("max_pages"),
        exact_mean("pages").alias("avg_pages"),
    )


def per_genre(df: DataFrame) -> DataFrame:
    """Row count per exact genre text (NULL is one group)."""
    return df.groupBy("genre").agg(F.count(F.lit(1)).alias("book_count"))


def genre_decade_rollup(df: DataFrame) -> DataFrame:
    """Counts and mean pages per (genre, decade), per genre, and overall, tagged by ``level``."""
    decade = (F.col("published_year") - F.col("published_year") % 10).cast("int")
    rolled = (
        df.withColumn("decade", decade)
        .rollup("genre", "decade")
        .agg(
            F.count(F.lit(1)).alias("books"),
            exact_mean("pages").alias("avg_pages"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "genre").otherwise("total")
    return rolled.select(level.alias("level"), "genre", "decade", "books", "avg_pages")


def load_and_report(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Store the typed books table under ``root`` and publish its four reports as JSON.

    The table is committed in replace mode, so running the job again stores the rows once,
    not twice.  Returns the stored table as read back."""
    store = SnapshotStore(spark, root, DECLARED)
    store.commit({"books": (REPLACE, store.stage("books", rows.select(*BOOK_COLUMNS)))})
    stored = store.read("books")
    export_all(
        store,
        {
            "books_shortest": json_array_lines(shortest(stored)),
            "books_page_summary": json_object_lines(page_summary(stored), SUMMARY_NAMES),
            "books_per_genre": json_array_lines(per_genre(stored)),
            "books_rated_shortest": json_array_lines(rated_shortest(stored)),
        },
    )
    return stored


# -- queries over a base folder -------------------------------------------------------------


def books_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortest(books(spark, base_dir))


def books_rated_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    return rated_shortest(books(spark, base_dir))


def books_page_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_summary(books(spark, base_dir))


def books_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_genre(books(spark, base_dir))


def books_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_rows(books(spark, base_dir), "copies")


def books_genre_decade_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_decade_rollup(books(spark, base_dir))


def books_load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_and_report(spark, books(spark, base_dir), new_run_dir(spark, "books"))


def books_json_rows_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the shortest-books report as JSON-array lines and read the lines back."""
    store = SnapshotStore(spark, new_run_dir(spark, "books-export"))
    export_lines(store, "books_shortest", json_array_lines(books_shortest(spark, base_dir)))
    return read_lines(store, "books_shortest")


def books_summary_object_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the page summary as one JSON object and read the line back."""
    store = SnapshotStore(spark, new_run_dir(spark, "books-summary"))
    lines = json_object_lines(books_page_summary(spark, base_dir), SUMMARY_NAMES)
    export_lines(store, "books_page_summary", lines)
    return read_lines(store, "books_page_summary")


# -- the same results stated in SQL (DuckDB dialect) over the raw tables, for the tests -----

_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in SHORTEST_ORDER)
BOOKS_SHORTEST_SQL = f"SELECT * FROM books ORDER BY {_ORDER_SQL} LIMIT 18"
BOOKS_RATED_SHORTEST_SQL = f"SELECT * FROM books WHERE rating > 2 ORDER BY {_ORDER_SQL} LIMIT 18"
BOOKS_PAGE_SUMMARY_SQL = """
SELECT CAST(SUM(pages) AS DOUBLE) AS sum_pages, CAST(MIN(pages) AS DOUBLE) AS min_pages,
       CAST(MAX(pages) AS DOUBLE) AS max_pages,
       CAST(SUM(pages) AS DOUBLE) / COUNT(pages) AS avg_pages
FROM books
"""
BOOKS_PER_GENRE_SQL = "SELECT genre, COUNT(*) AS book_count FROM books GROUP BY genre"
BOOKS_REPEATED_ROWS_SQL = """
SELECT title, author, genre, pages, published_year, isbn, rating, views, COUNT(*) AS copies
FROM books GROUP BY ALL HAVING COUNT(*) > 1
"""
BOOKS_GENRE_DECADE_ROLLUP_SQL = """
SELECT CASE GROUPING(genre, decade) WHEN 0 THEN 'detail' WHEN 1 THEN 'genre' ELSE 'total' END
           AS level,
       genre, decade, COUNT(*) AS books, CAST(SUM(pages) AS DOUBLE) / COUNT(pages) AS avg_pages
FROM (SELECT *, CAST(published_year - published_year % 10 AS INTEGER) AS decade FROM books)
GROUP BY ROLLUP (genre, decade)
"""
BOOKS_LOAD_AND_REPORT_SQL = "SELECT * FROM books"
