"""Names and schemas of the raw tables the jobs read.

Each raw table is one Parquet data set named ``<base_dir>/<name>.parquet``.  The schemas are
the typed shapes the jobs load into; the readers in ``sources`` cast raw text to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOKS_SCHEMA = (
    "title STRING, author STRING, genre STRING, pages INT, published_year INT, "
    "isbn STRING, rating FLOAT, views INT"
)
OFFERS_SCHEMA = "id BIGINT, title STRING, price DECIMAL(18,2), place STRING, date DATE"
MUSIC_SCHEMA = (
    "id BIGINT, artist STRING, song STRING, duration_ms INT, year INT, tempo DECIMAL(18,3), "
    "genre STRING, energy DECIMAL(18,3), key INT, loudness DECIMAL(18,3)"
)
PRODUCTS_SCHEMA = (
    "id BIGINT, name STRING, price DECIMAL(27,15), quantity INT, from_city STRING, "
    "is_available BOOLEAN, views INT"
)
PASSENGERS_SCHEMA = (
    "passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, age DECIMAL(6,2), "
    "sib_sp INT, parch INT, ticket STRING, fare DECIMAL(12,4), cabin STRING, embarked STRING"
)
PASSENGERS_TEST_SCHEMA = (
    "passenger_id BIGINT, pclass INT, name STRING, sex STRING, age DECIMAL(6,2), "
    "sib_sp INT, parch INT, ticket STRING, fare DECIMAL(12,4), cabin STRING, embarked STRING"
)
PREDICTIONS_SCHEMA = "passenger_id BIGINT, survived INT"
UPDATES_SCHEMA = "id BIGINT, product_id BIGINT, update_method STRING, update_param STRING, seq BIGINT"

# Columns of the stored tables; a load that would write others is refused.
DECLARED = {
    "books": BOOKS_SCHEMA,
    "books_prices": OFFERS_SCHEMA,
    "music_data": f"{MUSIC_SCHEMA}, source STRING, record_id BIGINT",
    "products": PRODUCTS_SCHEMA,
    "updates": UPDATES_SCHEMA,
    "train": PASSENGERS_SCHEMA,
    "test": PASSENGERS_TEST_SCHEMA,
    "gender_submission": PREDICTIONS_SCHEMA,
}

BOOK_COLUMNS = ["title", "author", "genre", "pages", "published_year", "isbn", "rating", "views"]
MUSIC_COLUMNS = [
    "id", "artist", "song", "duration_ms", "year", "tempo", "genre", "energy", "key", "loudness",
]
PRODUCT_COLUMNS = ["id", "name", "price", "quantity", "from_city", "is_available", "views"]
PASSENGER_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket",
    "fare", "cabin", "embarked",
]
TEST_PASSENGER_COLUMNS = [c for c in PASSENGER_COLUMNS if c != "survived"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
