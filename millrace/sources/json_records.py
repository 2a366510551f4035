"""Parse and flatten JSON from files or string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.nested import concat_arrays, parse_json
from millrace.operators.cleaning import with_pushdown_barrier


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each contain a JSON array of objects. Missing keys become null."""
    reader = spark.read.schema(schema).options(multiLine=True, allowSingleQuotes=False)
    return reader.json(path, mode="FAILFAST")


def with_parsed_json(
    df: DataFrame, json_col: ColumnOrName, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the typed column ``output_col``, which is null if parsing fails."""
    return with_pushdown_barrier(df, **{output_col: parse_json(json_col, data_type)})


def unpack_fields(
    df: DataFrame, json_col: str, fields: Sequence[str], flag: str
) -> DataFrame:
    """Extract ``fields`` from the JSON object in ``json_col`` as string columns.

    The ``flag`` column is true if the JSON is null, malformed or not an object. Missing keys
    become null without setting the flag.
    """
    data_type = "struct<" + ",".join(f"`{field}`:string" for field in fields) + ">"
    return with_parsed_json(df, json_col, data_type, "_object").select(
        *df.columns, "_object.*", F.col("_object").isNull().alias(flag)
    )


def explode_records(
    df: DataFrame, array_col: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` into rows of ``keep_cols``, 1-based ``entry_no`` and struct fields."""
    return df.select(
        *keep_cols, F.posexplode(array_col).alias("_place", "_record")
    ).select(
        *keep_cols, (F.col("_place") + 1).cast("long").alias("entry_no"), "_record.*"
    )


def explode_groups(
    df: DataFrame,
    struct_col: str,
    array_fields: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Concatenate ``array_fields`` of ``struct_col`` in order and apply :func:`explode_records`."""
    return explode_records(
        df, concat_arrays(*[F.col(struct_col)[f] for f in array_fields]), keep_cols
    )
