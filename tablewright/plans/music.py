"""Music tracks from two sources merged into one table, with rejects and reports.

A raw record lists the fields it carried in ``present_keys``.  It is accepted when all six
required fields are present (a present field may still be NULL); accepted records are numbered
1, 2, ... in ``record_id`` order.  Reports that do not show the id run straight on the accepted
records; top-k reports that show it count the records before each of the few rows they return, so
the table is never sorted for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import exact_mean
from tablewright.operators import nearest_rows, number_rows, top_n_per_group
from tablewright.session import new_run_dir
from tablewright.sources import (
    REPLACE,
    SnapshotStore,
    checked_cast,
    export_all,
    json_array_lines,
    read_csv_records,
    read_msgpack_records,
)
from tablewright.tables import DECLARED, MUSIC_COLUMNS, MUSIC_SCHEMA, read_table

REQUIRED_FIELDS = ["artist", "song", "duration_ms", "year", "tempo", "genre"]
OPTIONAL_FIELDS = ["energy", "key", "loudness"]
TRACK_IDENTITY = ["artist", "song", "duration_ms", "year", "tempo", "genre"]
SHORTEST_K = 8
SLOWEST_K = 23
SLOWEST_AFTER_YEAR = 2000
TOP_ARTISTS = 3
SIMILAR_K = 5
SOUND = ["tempo", "energy", "loudness"]

STORED_TABLES = DECLARED | {"music_rejects": "record_id BIGINT, source STRING, missing ARRAY<STRING>"}


def raw_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracks")


def missing_required(present_keys: str = "present_keys"):
    """The required fields absent from ``present_keys``, in declaration order."""
    return F.filter(
        F.array(*[F.lit(f) for f in REQUIRED_FIELDS]),
        lambda f: ~F.array_contains(F.col(present_keys), f),
    )


def merge_sources(sources: dict[str, DataFrame], key_order: list[str] | None = None) -> DataFrame:
    """One raw record table from several sources whose fields differ.

    Each source is tagged with its name; a field a source lacks is NULL and missing from that
    record's ``present_keys`` (unless the source already carries ``present_keys``).  Records are
    kept as they are - a track that arrives through two sources stays twice."""
    tagged = []
    for name, df in sources.items():
        fields = [c for c in df.columns if c not in ("record_id", "present_keys", "source")]
        keys = df["present_keys"] if "present_keys" in df.columns else F.array(*[F.lit(c) for c in fields])
        tagged.append(df.withColumn("present_keys", keys).withColumn("source", F.lit(name)))
    merged = tagged[0]
    for more in tagged[1:]:
        merged = merged.unionByName(more, allowMissingColumns=True)
    return merged.select(*key_order) if key_order else merged


def tracks_from_files(spark: SparkSession, msgpack_path: str, csv_path: str) -> DataFrame:
    """Raw records of MessagePack files (arrays of maps) and of semicolon files with a header.

    ``record_id`` numbers them 1, 2, ...: the MessagePack files first, then the others, each kind in
    file-name order and a file's records in their own.  A field that a map or a header lacks is
    NULL and missing from ``present_keys``; a value of another type stops the job, naming the file."""
    schema = MUSIC_SCHEMA.removeprefix("id BIGINT, ")
    fields = T.StructType.fromDDL(schema).fields
    maps = read_msgpack_records(spark, msgpack_path, [f.name for f in fields]).select(
        "_file", F.lit(0).cast("bigint").alias("_block"), F.col("_pos").alias("_row"), "present_keys",
        *[checked_cast(f, F.col(f.name)) for f in fields],
    )
    raw = merge_sources({"msgpack": maps, "csv": read_csv_records(spark, csv_path, schema)})
    in_file_order = [F.col("source") != "msgpack", "_file", "_block", "_row"]
    return number_rows(raw, in_file_order, id_col="record_id").drop("_file", "_block", "_row")


def split_tracks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected).  Accepted keeps record_id, source and the nine music fields, an
    absent optional field read as NULL; rejected lists record_id, source and the missing fields."""
    checked = raw.withColumn("missing", missing_required())
    accepted = checked.where(F.size("missing") == 0).select(
        "record_id",
        "source",
        *REQUIRED_FIELDS,
        *[
            F.when(F.array_contains("present_keys", f), F.col(f)).alias(f)
            for f in OPTIONAL_FIELDS
        ],
    )
    rejected = checked.where(F.size("missing") > 0).select("record_id", "source", "missing")
    return accepted, rejected


def with_music_ids(accepted: DataFrame) -> DataFrame:
    """The music table: accepted records numbered 1..N by record_id (keeps ``source``)."""
    return number_rows(accepted, ["record_id"], id_col="id").select(*MUSIC_COLUMNS, "source", "record_id")


def music_ids(accepted: DataFrame) -> DataFrame:
    """record_id -> music id for every accepted record, numbering one narrow column."""
    return number_rows(accepted.select("record_id"), ["record_id"], id_col="id")


def _with_ids(accepted: DataFrame, top: DataFrame) -> DataFrame:
    """Attach music ids to the few rows of a top-k result.

    A track's id is the number of accepted records up to its own, so one pass over ``record_id``
    counts them for all k rows at once and nothing is sorted."""
    rows = top.collect()  # k rows
    if not rows:
        return top.select(F.col("record_id").alias("id"), *MUSIC_COLUMNS[1:])
    counts = accepted.agg(*[F.count_if(F.col("record_id") <= row["record_id"]) for row in rows]).first()
    columns = top.select(*MUSIC_COLUMNS[1:]).schema.fields
    numbered = [(n, *[row[f.name] for f in columns]) for n, row in zip(counts, rows, strict=True)]
    schema = T.StructType([T.StructField("id", T.LongType()), *columns])
    return top.sparkSession.createDataFrame(numbered, schema)


def shortest(accepted: DataFrame, k: int = SHORTEST_K) -> DataFrame:
    """The k shortest tracks (NULL duration last, then id)."""
    top = accepted.orderBy(F.col("duration_ms").asc_nulls_last(), "record_id").limit(k)
    return _with_ids(accepted, top).orderBy(F.col("duration_ms").asc_nulls_last(), "id")


def recent_slowest(accepted: DataFrame, k: int = SLOWEST_K, after: int = SLOWEST_AFTER_YEAR) -> DataFrame:
    """The k slowest tracks released after ``after`` (NULL tempo last, then id)."""
    top = (
        accepted.where(F.col("year") > after)
        .orderBy(F.col("tempo").asc_nulls_last(), "record_id")
        .limit(k)
    )
    return _with_ids(accepted, top).orderBy(F.col("tempo").asc_nulls_last(), "id")


def duration_summary(accepted: DataFrame) -> DataFrame:
    return accepted.agg(
        F.sum("duration_ms").cast("bigint").alias("total_duration"),
        F.min("duration_ms").alias("min_duration"),
        F.max("duration_ms").alias("max_duration"),
        exact_mean("duration_ms").alias("avg_duration"),
    )


def per_genre(accepted: DataFrame) -> DataFrame:
    """Track count per whole genre text; the text is one opaque value and is never split."""
    return accepted.groupBy("genre").agg(F.count(F.lit(1)).alias("frequency"))


def duration_quantiles(accepted: DataFrame) -> DataFrame:
    """Per year: exact count and sketch quantiles (rank error at most n / 10000) of duration."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 10000)
    return (
        accepted.where(F.col("year").isNotNull() & F.col("duration_ms").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q"))
        .select(
            "year", "tracks",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def top_artists_per_decade(accepted: DataFrame, n: int = TOP_ARTISTS) -> DataFrame:
    """The n artists with most tracks per decade; ties by artist (code point order)."""
    counts = (
        accepted.where(F.col("artist").isNotNull() & F.col("year").isNotNull())
        .withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
        .groupBy("decade", "artist")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    ranked = top_n_per_group(
        counts, "decade", [F.col("tracks").desc(), F.col("artist").asc()], n, salt_col="artist"
    )
    return ranked.select("decade", F.col("rank").cast("int").alias("rank"), "artist", "tracks")


def cross_source_duplicates(accepted: DataFrame) -> DataFrame:
    """Tracks (six identity fields, none NULL) that arrived through both sources."""
    complete = accepted.dropna(subset=TRACK_IDENTITY)
    groups = (
        complete.groupBy(*TRACK_IDENTITY)
        .agg(
            F.count_if(F.col("source") == "msgpack").alias("msgpack_rows"),
            F.count_if(F.col("source") == "csv").alias("csv_rows"),
            F.min("record_id").alias("record_id"),
        )
        .where((F.col("msgpack_rows") > 0) & (F.col("csv_rows") > 0))
    )
    return groups.join(music_ids(accepted), "record_id").select(
        *TRACK_IDENTITY, "msgpack_rows", "csv_rows", F.col("id").alias("min_id")
    )


def similar_tracks(accepted: DataFrame, k: int = SIMILAR_K) -> DataFrame:
    """For each track of known tempo, energy and loudness the ``k`` others that sound most like it."""
    return nearest_rows(number_rows(accepted.select("record_id", *SOUND), ["record_id"], id_col="id"), "id", SOUND, k)


def merged_tracks(accepted: DataFrame) -> DataFrame:
    """One row per track: records that agree on all six identity fields, none NULL, become one.

    It has their smallest music id, and each optional field from the record with the smallest id
    that has a value there.  A record with a NULL identity field is a track of its own."""
    incomplete = F.greatest(*[F.col(c).isNull() for c in TRACK_IDENTITY])
    first_value = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in OPTIONAL_FIELDS]
    return (
        with_music_ids(accepted)
        .groupBy(*TRACK_IDENTITY, F.when(incomplete, F.col("id")).alias("own"))
        .agg(F.min("id").alias("id"), *first_value, F.count(F.lit(1)).alias("records"))
        .select(*MUSIC_COLUMNS, "records")
    )


def load_and_report(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store the music table and the rejects under ``root``; publish the four reports."""
    store = SnapshotStore(spark, root, STORED_TABLES)
    accepted, rejected = split_tracks(raw)
    staged = store.stage_all({"music_data": with_music_ids(accepted), "music_rejects": rejected})
    store.commit({name: (REPLACE, path) for name, path in staged.items()})
    stored = store.read("music_data")
    kept = stored.select(*MUSIC_COLUMNS)
    slowest = (
        kept.where(F.col("year") > SLOWEST_AFTER_YEAR)
        .orderBy(F.col("tempo").asc_nulls_last(), "id")
        .limit(SLOWEST_K)
    )
    export_all(
        store,
        {
            "music_shortest": json_array_lines(
                kept.orderBy(F.col("duration_ms").asc_nulls_last(), "id").limit(SHORTEST_K)
            ),
            "music_duration_summary": json_array_lines(duration_summary(kept)),
            "music_per_genre": json_array_lines(per_genre(kept)),
            "music_recent_slowest": json_array_lines(slowest),
        },
    )
    return kept


# -- queries over a base folder -------------------------------------------------------------


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_tracks(raw_tracks(spark, base_dir))[0]


def tracks_rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_tracks(raw_tracks(spark, base_dir))[1]


def tracks_load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_and_report(spark, raw_tracks(spark, base_dir), new_run_dir(spark, "music"))


def music_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortest(_accepted(spark, base_dir))


def music_recent_slowest(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_slowest(_accepted(spark, base_dir))


def music_duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_summary(_accepted(spark, base_dir))


def music_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_genre(_accepted(spark, base_dir))


def music_duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_quantiles(_accepted(spark, base_dir))


def music_top_artists_per_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_artists_per_decade(_accepted(spark, base_dir))


def tracks_cross_source_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_source_duplicates(_accepted(spark, base_dir))


def music_similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_tracks(_accepted(spark, base_dir))


def music_merged_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_tracks(_accepted(spark, base_dir))


# -- the same results stated in SQL (DuckDB dialect) over the raw tables, for the tests -----

MUSIC_TABLE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY record_id) AS id, artist, song, duration_ms, year, tempo,
       genre,
       CASE WHEN list_contains(present_keys, 'energy') THEN energy END AS energy,
       CASE WHEN list_contains(present_keys, 'key') THEN key END AS key,
       CASE WHEN list_contains(present_keys, 'loudness') THEN loudness END AS loudness,
       source
FROM tracks
WHERE list_contains(present_keys, 'artist') AND list_contains(present_keys, 'song')
  AND list_contains(present_keys, 'duration_ms') AND list_contains(present_keys, 'year')
  AND list_contains(present_keys, 'tempo') AND list_contains(present_keys, 'genre')
"""
_COLS = ", ".join(MUSIC_COLUMNS)
TRACKS_LOAD_AND_REPORT_SQL = f"SELECT {_COLS} FROM ({MUSIC_TABLE_SQL})"
TRACKS_REJECTED_RECORDS_SQL = """
SELECT record_id, source,
       list_filter(['artist', 'song', 'duration_ms', 'year', 'tempo', 'genre'],
                   lambda f: NOT list_contains(present_keys, f)) AS missing
FROM tracks
WHERE len(list_filter(['artist', 'song', 'duration_ms', 'year', 'tempo', 'genre'],
                      lambda f: NOT list_contains(present_keys, f))) > 0
"""
MUSIC_MERGED_TRACKS_SQL = f"""
SELECT MIN(id) AS id, artist, song, duration_ms, year, tempo, genre,
       arg_min(energy, id) FILTER (WHERE energy IS NOT NULL) AS energy,
       arg_min(key, id) FILTER (WHERE key IS NOT NULL) AS key,
       arg_min(loudness, id) FILTER (WHERE loudness IS NOT NULL) AS loudness, COUNT(*) AS records
FROM ({MUSIC_TABLE_SQL})
GROUP BY artist, song, duration_ms, year, tempo, genre,
         CASE WHEN artist IS NULL OR song IS NULL OR duration_ms IS NULL OR year IS NULL
                OR tempo IS NULL OR genre IS NULL THEN id END
"""
MUSIC_SHORTEST_SQL = f"""
SELECT {_COLS} FROM ({MUSIC_TABLE_SQL}) ORDER BY duration_ms ASC NULLS LAST, id LIMIT 8
"""
MUSIC_RECENT_SLOWEST_SQL = f"""
SELECT {_COLS} FROM ({MUSIC_TABLE_SQL}) WHERE year > 2000
ORDER BY tempo ASC NULLS LAST, id LIMIT 23
"""
MUSIC_DURATION_SUMMARY_SQL = f"""
SELECT CAST(SUM(duration_ms) AS BIGINT) AS total_duration, MIN(duration_ms) AS min_duration,
       MAX(duration_ms) AS max_duration,
       CAST(SUM(duration_ms) AS DOUBLE) / COUNT(duration_ms) AS avg_duration
FROM ({MUSIC_TABLE_SQL})
"""
MUSIC_PER_GENRE_SQL = f"SELECT genre, COUNT(*) AS frequency FROM ({MUSIC_TABLE_SQL}) GROUP BY genre"
MUSIC_TOP_ARTISTS_PER_DECADE_SQL = f"""
SELECT decade, CAST(rank AS INTEGER) AS rank, artist, tracks FROM (
  SELECT decade, artist, tracks,
         ROW_NUMBER() OVER (PARTITION BY decade ORDER BY tracks DESC, artist ASC) AS rank
  FROM (SELECT CAST(year - year % 10 AS INTEGER) AS decade, artist, COUNT(*) AS tracks
        FROM ({MUSIC_TABLE_SQL}) WHERE artist IS NOT NULL AND year IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 3
"""
TRACKS_CROSS_SOURCE_DUPLICATES_SQL = f"""
SELECT artist, song, duration_ms, year, tempo, genre,
       COUNT(*) FILTER (WHERE source = 'msgpack') AS msgpack_rows,
       COUNT(*) FILTER (WHERE source = 'csv') AS csv_rows, MIN(id) AS min_id
FROM ({MUSIC_TABLE_SQL})
WHERE artist IS NOT NULL AND song IS NOT NULL AND duration_ms IS NOT NULL
  AND year IS NOT NULL AND tempo IS NOT NULL AND genre IS NOT NULL
GROUP BY artist, song, duration_ms, year, tempo, genre
HAVING COUNT(*) FILTER (WHERE source = 'msgpack') > 0 AND COUNT(*) FILTER (WHERE source = 'csv') > 0
"""
