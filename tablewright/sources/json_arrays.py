"""Files that each hold one JSON array of objects.

Such a file cannot be split (its one value spans the whole file), so each file is read whole by
one task and the array is parsed with the table's element schema (numbers go straight to
their declared types, so decimals keep every digit) and exploded with its positions; many
files read in parallel; a file that is not such an array stops the job with its name.  Keys
are conformed to the table's column names, keys the table does not declare are dropped and
absent keys become NULL.  Records are numbered in file order, then array order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.ordering import number_rows
from tablewright.sources.delimited import checked_cast


def read_json_array_records(
    spark: SparkSession, path: str | list[str], schema: str, renames: Mapping[str, str]
) -> DataFrame:
    """One row per array element: ``_file``, ``_pos`` and the declared fields.

    ``schema`` names the fields as the table declares them; ``renames`` maps a table column to
    the key used in the files (``from_city`` -> ``fromCity``)."""
    target = T.StructType.fromDDL(schema)
    # Values are read as their types, which keeps all digits, and as text: one that has text but no
    # value does not parse and stops the job with the file's name.
    typed, text = (
        T.ArrayType(T.StructType([T.StructField(renames.get(f.name, f.name), kind(f)) for f in target.fields]))
        for kind in (lambda f: f.dataType, lambda f: T.StringType())
    )
    whole = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("_file"), "value"
    )
    array = F.coalesce(
        F.from_json("value", text),
        F.raise_error(F.concat(F.lit("not a JSON array of objects: "), F.col("_file"))),
    )
    values = F.coalesce(F.from_json("value", typed), F.array().cast(typed))
    both = F.zip_with(array, values, lambda t, v: F.struct(t.alias("text"), v.alias("typed")))
    parsed = whole.select("_file", F.posexplode(both).alias("_pos", "_r"))
    return parsed.select(
        "_file",
        "_pos",
        *[
            F.coalesce(F.col(f"_r.typed.`{key}`"), checked_cast(f, F.col(f"_r.text.`{key}`"))).alias(f.name)
            for f in target.fields for key in [renames.get(f.name, f.name)]
        ],
    )


def read_json_array_table(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    renames: Mapping[str, str],
    id_col: str = "id",
) -> DataFrame:
    """Records of all files numbered 1, 2, ... in file-name order, then array order."""
    records = read_json_array_records(spark, path, schema, renames)
    numbered = number_rows(records, ["_file", "_pos"], id_col=id_col)
    target = T.StructType.fromDDL(schema)
    return numbered.select(id_col, *[f.name for f in target.fields])
