"""Book price offers: date validation, storage, joins with books and offer analytics.

An offer is stored only when its ``date_text`` is a real day.month.year date; the others go to
a quarantine with their raw values.  Reports that pair books with offers pre-aggregate both
sides per title before joining wherever the report allows it, so one title carried by a large
share of the offers never multiplies into a huge intermediate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import exact_mean, parse_day_month_year
from tablewright.operators import max_of_preceding, near_pairs, number_rows, previous_row
from tablewright.plans.books import books
from tablewright.session import ensure_checkpoint_dir, new_run_dir
from tablewright.sources import REPLACE, SnapshotStore, export_csv
from tablewright.tables import DECLARED, read_table

LATE_WINDOW = 100
OLDEST_K = 10
# Pairs generated per chunk of a title's pairs.
PAIR_CHUNK_ROWS = 1_000_000


def raw_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_offers")


def split_offers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored, quarantined): offers with a valid date, typed; the others with raw values."""
    parsed = raw.withColumn("date", parse_day_month_year("date_text"))
    stored = parsed.where(F.col("date").isNotNull()).select("id", "title", "price", "place", "date")
    quarantined = parsed.where(F.col("date").isNull()).select(
        "id", "title", "price", "place", "date_text",
        F.when(F.col("date_text").isNull(), "missing date").otherwise("invalid date").alias("reason"),
    )
    return stored, quarantined


def stored_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_offers(raw_offers(spark, base_dir))[0]


def title_totals(offers: DataFrame) -> DataFrame:
    """Per offered title: the summed price, how many offers have a price, and how many there are."""
    return offers.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.sum("price").alias("_sum"),
        F.count("price").alias("_priced"),
        F.count(F.lit(1)).alias("_offers"),
    )


def title_pairs(
    books_df: DataFrame, offers: DataFrame, chunk_rows: int = PAIR_CHUNK_ROWS, totals: DataFrame | None = None
) -> DataFrame:
    """Every (book row, offer) pair with exactly equal titles; NULL titles never match.

    Both columns of a pair hold the same title, so a title's pairs are just its book-row count
    times its offer count copies of it.  Both sides are counted per title (combined map-side),
    the two small count tables are joined, and each title's copies are cut into chunks of
    ``chunk_rows`` that are spread over the shuffle partitions before they are generated.  A
    title with a large share of both sides thus never sends its rows, or its pairs, through one
    task.  ``totals`` are the offers' ``title_totals`` if they are at hand."""
    per_book = books_df.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("_books")
    )
    per_offer = (totals or title_totals(offers)).select("title", "_offers")
    pairs = F.col("_books") * F.col("_offers")
    chunks = per_book.join(per_offer, "title").select(
        "title",
        pairs.alias("_pairs"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(pairs / chunk_rows) - 1)).alias("_chunk"),
    )
    # A numbered repartition is kept as asked: adaptive execution would otherwise merge these
    # few small rows into one partition, and one task would generate every pair.
    width = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(width, "title", "_chunk")
    copies = F.least(F.lit(chunk_rows).cast("bigint"), F.col("_pairs") - F.col("_chunk") * chunk_rows)
    return spread.select(
        F.col("title").alias("book_title"),
        F.col("title").alias("offer_title"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("_copy"),
    ).drop("_copy")


def price_by_genre(books_df: DataFrame, offers: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Mean offer price, top rating and pair count per genre of the pairs' book rows.

    Offers are reduced to (sum, priced count, count) per title and books to (rows, top
    rating) per (title, genre) before the join; per-genre figures are then weighted sums, equal
    to aggregating the explicit pairs.  ``totals`` are the offers' ``title_totals`` if they are at hand."""
    per_title = totals or title_totals(offers)
    per_book = books_df.where(F.col("title").isNotNull()).groupBy("title", "genre").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("rating").alias("_top")
    )
    joined = per_book.join(per_title, "title")
    return joined.groupBy("genre").agg(
        F.try_divide(
            F.sum(F.col("_sum") * F.col("_rows")).cast("double"),
            F.sum(F.col("_priced") * F.col("_rows")),
        ).alias("avg_price"),
        F.max("_top").alias("max_rating"),
        F.sum(F.col("_offers") * F.col("_rows")).cast("bigint").alias("pair_count"),
    )


def oldest_pairs(
    books_df: DataFrame, offers: DataFrame, k: int = OLDEST_K, totals: DataFrame | None = None
) -> DataFrame:
    """Title and year of the k earliest-published pairs (year NULL last, then title).

    Every pair of a book row repeats that row's (title, year), so the first k pairs come from
    the first k book rows that have any offer; only those are expanded, at most k times each.
    ``totals`` are the offers' ``title_totals`` if they are at hand."""
    per_title = (totals or title_totals(offers)).select("title", "_offers")
    order = [F.col("published_year").asc_nulls_last(), F.col("title").asc_nulls_last()]
    first = books_df.select("title", "published_year").join(per_title, "title").orderBy(*order).limit(k)
    expanded = first.select(
        "title", "published_year",
        F.explode(F.sequence(F.lit(1), F.least(F.col("_offers"), F.lit(k)))).alias("_copy"),
    )
    return expanded.orderBy(*order).limit(k).select("title", "published_year")


def late_arrivals(offers: DataFrame, window: int = LATE_WINDOW, block_rows: int = 1_000_000) -> DataFrame:
    """Offers dated before the latest date among the ``window`` offers stored just before them."""
    numbered = number_rows(offers.select("id", "date"), ["id"], id_col="_pos")
    with_max = max_of_preceding(numbered, "_pos", "date", window, "_latest_before", block_rows)
    return with_max.where(F.col("date") < F.col("_latest_before")).select(
        "id", "date", F.datediff("_latest_before", "date").cast("int").alias("lateness_days")
    )


def price_by_title(books_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offered title: count, price range and mean, date span, and whether books list it."""
    stats = offers.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = books_df.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.lit(True).alias("listed")
    )
    return stats.join(listed, "title", "left").select(
        *stats.columns, F.coalesce("listed", F.lit(False)).alias("listed")
    )


def price_moves(offers: DataFrame) -> DataFrame:
    """Per offer: the price of the title's previous offer (by date, then id) and the change."""
    titled = offers.where(F.col("title").isNotNull()).select("id", "title", "date", "price")
    moved = previous_row(titled, "title", ["date", "id"], ["price"])
    return moved.select(
        "id", "title", "date", "price", "prev_price",
        (F.col("price") - F.col("prev_price")).alias("price_change"),
    )


def unmatched_titles(books_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Titles found only in books ('books_only') or only among offers ('offers_only')."""
    b = books_df.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_b"))
    o = offers.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_o"))
    both = b.join(o, "title", "full_outer").where(F.col("_b").isNull() | F.col("_o").isNull())
    return both.select(
        "title",
        F.when(F.col("_o").isNull(), "books_only").otherwise("offers_only").alias("side"),
        F.coalesce("_b", "_o").alias("rows"),
    )


def title_repair(books_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Each offered title that no book has exactly, its offers, and the book title it may mean.

    That is the one fewest edits away, at most two, after lower-casing both and removing outer
    spaces; of equals the first by code point.  Without one, ``book_title`` and ``edits`` are NULL."""
    same = F.trim(F.lower("title"))
    listed = books_df.where(F.col("title").isNotNull()).groupBy("title").agg(same.alias("book_text"))
    wanted = offers.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("offers"), same.alias("text")
    ).join(listed, "title", "left_anti")
    spelled = listed.groupBy("book_text").agg(F.min("title").alias("book_title"))
    ensure_checkpoint_dir(offers.sparkSession)
    # No title is nearer than one that differs in case or outer spaces alone; only the others need a search.
    same_text = spelled.select(F.col("book_text").alias("text"), F.col("book_title").alias("same_title"))
    wanted = wanted.join(same_text, "text", "left").checkpoint()
    near = near_pairs(wanted.where("same_title IS NULL").select("text").distinct(), spelled.select("book_text"))
    best = near.join(spelled, "book_text").groupBy("text").agg(F.min(F.struct("edits", "book_title")).alias("best"))
    return wanted.join(best, "text", "left").select(
        "title", "offers", F.coalesce("same_title", "best.book_title").alias("book_title"),
        F.when(F.col("same_title").isNotNull(), 0).otherwise(F.col("best.edits")).alias("edits"),
    )


def cheapest_place(books_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Per listed title: the place that sells it cheapest now, how many places sell it, and the highest price.

    Only each place's latest offer of a title (by date, then id) holds; a NULL place is one place.  Equal
    lowest prices go to the later date, then the higher id.  A title nobody offers has no places and NULLs."""
    priced = offers.where(F.col("title").isNotNull() & F.col("price").isNotNull())
    current = priced.groupBy("title", "place").agg(F.max(F.struct("date", "id", "price")).alias("now")).select(
        "title", F.struct("now.id", "place", "now.price", "now.date").alias("offer")
    )
    cheapest_first = F.struct(-F.col("offer.price"), F.col("offer.date"), F.col("offer.id"))
    per_title = current.groupBy("title").agg(
        F.count(F.lit(1)).alias("places"),
        F.max_by("offer", cheapest_first).alias("best"),
        F.max("offer.price").alias("highest_price"),
    )
    listed = books_df.where(F.col("title").isNotNull()).select("title").distinct()
    return listed.join(per_title, "title", "left").select(
        "title", F.coalesce("places", F.lit(0).cast("bigint")).alias("places"), F.col("best.id").alias("offer_id"),
        "best.place", "best.price", "best.date", "highest_price",
    )


def price_index(offers: DataFrame) -> DataFrame:
    """Monthly price index (100 in the first month) that compares each title only with itself.

    ``change`` is the geometric mean, over the titles offered both in a month and in the nearest earlier
    month with offers, of the ratio of their mean prices.  A month without such a title keeps the index."""
    priced = offers.where(F.col("title").isNotNull() & (F.col("price") > 0))
    monthly = priced.groupBy("title", F.trunc("date", "month").alias("month")).agg(exact_mean("price").alias("mean"))
    # Windows over all months see one row a month, however many offers there are.
    in_time = Window.orderBy("month")
    months = monthly.select("month").distinct().withColumn("earlier", F.lag("month").over(in_time))
    of_title = Window.partitionBy("title").orderBy("month")
    steps = monthly.select(
        "month", F.lag("month").over(of_title).alias("earlier"), F.log(F.col("mean") / F.lag("mean").over(of_title)).alias("step")
    ).where(F.col("earlier").isNotNull())
    # Titles last seen in some other month are counted apart and fall out in the join.
    compared = steps.groupBy("month", "earlier").agg(F.count(F.lit(1)).alias("titles"), F.avg("step").alias("step"))
    return months.join(compared, ["month", "earlier"], "left").select(
        "month",
        F.coalesce("titles", F.lit(0).cast("bigint")).alias("titles"),
        F.exp("step").alias("change"),
        (100 * F.exp(F.coalesce(F.sum("step").over(in_time), F.lit(0.0)))).alias("price_index"),
    )


def distinct_titles_approx(raw: DataFrame) -> DataFrame:
    """Per place: exact offer count and a HyperLogLog++ estimate (1% rsd) of distinct titles."""
    return raw.groupBy("place").agg(
        F.count(F.lit(1)).alias("offers"),
        F.approx_count_distinct("title", 0.01).alias("distinct_titles"),
    )


def median_price_approx(raw: DataFrame) -> DataFrame:
    """Per place: exact priced count and a sketch median (rank error at most 1/10000)."""
    return raw.where(F.col("price").isNotNull()).groupBy("place").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx("price", 0.5, 10000).alias("median_price"),
    )


def daily_figures(offers: DataFrame) -> DataFrame:
    """Per (date, place): offer count, priced count, mean / min / max price."""
    return offers.groupBy("date", "place").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("price").alias("priced"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def place_monthly(offers: DataFrame) -> DataFrame:
    """Per place and calendar month of stored offers: counts and price figures."""
    return offers.groupBy("place", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("price").alias("priced"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def load_and_report(spark: SparkSession, raw: DataFrame, books_df: DataFrame, root: str) -> DataFrame:
    """Store valid offers and the quarantine under ``root``; publish the three join reports."""
    store = SnapshotStore(spark, root, DECLARED)
    stored, quarantined = split_offers(raw)
    store.commit(
        {
            "books_prices": (REPLACE, store.stage("books_prices", stored)),
            "offers_quarantine": (REPLACE, store.stage("offers_quarantine", quarantined)),
        }
    )
    table = store.read("books_prices")
    # All three reports start from the same totals, so the offers are read and grouped once.
    totals = spark.read.parquet(store.stage("title_totals", title_totals(table)))
    export_csv(
        store, "prices_title_pairs", title_pairs(books_df, table, totals=totals), ["book_title", "offer_title"]
    )
    export_csv(
        store, "prices_by_genre", price_by_genre(books_df, table, totals),
        ["genre", "avg_price", "max_rating", "pair_count"],
    )
    export_csv(
        store, "prices_oldest_books", oldest_pairs(books_df, table, totals=totals), ["title", "published_year"]
    )
    return table


# -- queries over a base folder -------------------------------------------------------------


def book_offers_bad_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_offers(raw_offers(spark, base_dir))[1].select("id", "date_text")


def book_offers_load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_and_report(
        spark, raw_offers(spark, base_dir), books(spark, base_dir), new_run_dir(spark, "offers")
    )


def prices_title_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_pairs(books(spark, base_dir), stored_offers(spark, base_dir))


def prices_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_by_genre(books(spark, base_dir), stored_offers(spark, base_dir))


def prices_oldest_books(spark: SparkSession, base_dir: str) -> DataFrame:
    return oldest_pairs(books(spark, base_dir), stored_offers(spark, base_dir))


def offers_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(stored_offers(spark, base_dir))


def offers_price_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_by_title(books(spark, base_dir), stored_offers(spark, base_dir))


def offers_price_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_moves(stored_offers(spark, base_dir))


def titles_without_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_titles(books(spark, base_dir), stored_offers(spark, base_dir))


def offers_title_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_repair(books(spark, base_dir), stored_offers(spark, base_dir))


def books_cheapest_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return cheapest_place(books(spark, base_dir), stored_offers(spark, base_dir))


def offers_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_index(stored_offers(spark, base_dir))


def offers_place_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_monthly(stored_offers(spark, base_dir))


def offers_distinct_titles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_titles_approx(raw_offers(spark, base_dir))


def offers_median_price_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return median_price_approx(raw_offers(spark, base_dir))


# -- the same results stated in SQL (DuckDB dialect) over the raw tables, for the tests -----

STORED_OFFERS_SQL = """
SELECT id, title, price, place,
       CAST(strptime(date_text, '%d.%m.%Y') AS DATE) AS date
FROM book_offers
WHERE regexp_full_match(date_text, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
  AND try_strptime(date_text, '%d.%m.%Y') IS NOT NULL
"""
BOOK_OFFERS_BAD_DATES_SQL = f"""
SELECT id, date_text FROM book_offers WHERE id NOT IN (SELECT id FROM ({STORED_OFFERS_SQL}))
"""
BOOK_OFFERS_LOAD_AND_REPORT_SQL = STORED_OFFERS_SQL
PRICES_TITLE_PAIRS_SQL = f"""
SELECT b.title AS book_title, o.title AS offer_title
FROM books b JOIN ({STORED_OFFERS_SQL}) o ON b.title = o.title
"""
PRICES_BY_GENRE_SQL = f"""
SELECT b.genre, CAST(SUM(o.price) AS DOUBLE) / COUNT(o.price) AS avg_price,
       MAX(b.rating) AS max_rating, COUNT(o.id) AS pair_count
FROM books b JOIN ({STORED_OFFERS_SQL}) o ON b.title = o.title
GROUP BY b.genre
"""
PRICES_OLDEST_BOOKS_SQL = f"""
SELECT b.title, b.published_year
FROM books b JOIN ({STORED_OFFERS_SQL}) o ON b.title = o.title
ORDER BY b.published_year ASC NULLS LAST, b.title ASC
LIMIT 10
"""
OFFERS_LATE_ARRIVALS_SQL = f"""
SELECT id, date, CAST(latest - date AS INTEGER) AS lateness_days
FROM (SELECT id, date, MAX(date) OVER (ORDER BY id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
             AS latest
      FROM ({STORED_OFFERS_SQL}))
WHERE date < latest
"""
OFFERS_PRICE_BY_TITLE_SQL = f"""
SELECT o.title, COUNT(*) AS offers, MIN(price) AS min_price, MAX(price) AS max_price,
       CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
       MIN(date) AS first_date, MAX(date) AS last_date,
       o.title IN (SELECT title FROM books WHERE title IS NOT NULL) AS listed
FROM ({STORED_OFFERS_SQL}) o WHERE o.title IS NOT NULL
GROUP BY o.title
"""
OFFERS_PRICE_MOVES_SQL = f"""
SELECT id, title, date, price,
       LAG(price) OVER (PARTITION BY title ORDER BY date, id) AS prev_price,
       price - LAG(price) OVER (PARTITION BY title ORDER BY date, id) AS price_change
FROM ({STORED_OFFERS_SQL}) WHERE title IS NOT NULL
"""
TITLES_WITHOUT_MATCH_SQL = f"""
SELECT title, 'books_only' AS side, COUNT(*) AS rows FROM books
WHERE title IS NOT NULL
  AND title NOT IN (SELECT title FROM ({STORED_OFFERS_SQL}) WHERE title IS NOT NULL)
GROUP BY title
UNION ALL
SELECT title, 'offers_only' AS side, COUNT(*) AS rows FROM ({STORED_OFFERS_SQL})
WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM books WHERE title IS NOT NULL)
GROUP BY title
"""
OFFERS_PLACE_MONTHLY_SQL = f"""
SELECT place, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS offers,
       COUNT(price) AS priced, CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM ({STORED_OFFERS_SQL}) GROUP BY ALL
"""
OFFERS_NEW_LOWS_SQL = f"""
SELECT id, title, price, previous_low
FROM (SELECT id, title, price, MIN(price) OVER (
          PARTITION BY title ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
      FROM ({STORED_OFFERS_SQL}) WHERE title IS NOT NULL AND price IS NOT NULL)
WHERE price < previous_low
"""
BOOKS_CHEAPEST_PLACE_SQL = f"""
WITH current_offers AS (
    SELECT * FROM ({STORED_OFFERS_SQL}) WHERE title IS NOT NULL AND price IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY title, place ORDER BY date DESC, id DESC) = 1
), best AS (
    SELECT *, COUNT(*) OVER (PARTITION BY title) AS places, MAX(price) OVER (PARTITION BY title) AS highest_price
    FROM current_offers
    QUALIFY ROW_NUMBER() OVER (PARTITION BY title ORDER BY price, date DESC, id DESC) = 1
)
SELECT b.title, COALESCE(places, 0) AS places, id AS offer_id, place, price, date, highest_price
FROM (SELECT DISTINCT title FROM books WHERE title IS NOT NULL) b LEFT JOIN best ON best.title = b.title
"""
OFFERS_PRICE_INDEX_SQL = f"""
WITH monthly AS (
    SELECT title, CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS mean
    FROM ({STORED_OFFERS_SQL}) WHERE title IS NOT NULL AND price > 0 GROUP BY ALL
), months AS (
    SELECT month, LAG(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM monthly)
), changes AS (
    SELECT m.month, COUNT(old.title) AS titles, EXP(AVG(LN(new.mean / old.mean))) AS change
    FROM months m JOIN monthly new ON new.month = m.month
    LEFT JOIN monthly old ON old.month = m.earlier AND old.title = new.title
    GROUP BY m.month
)
SELECT month, titles, change, 100 * PRODUCT(COALESCE(change, 1)) OVER (ORDER BY month) AS price_index FROM changes
"""
