"""Map data to the four warehouse column types: INT64, FLOAT, DATETIME and STRING."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from millrace.functions import named
from millrace.functions.measures import nan_to_null
from millrace.functions.nested import parse_variant
from millrace.operators.joins import with_group_aggregates
from millrace.storage.scratch import materialize

log = logging.getLogger(__name__)

SPARK_TYPES = {
    "INT64": "bigint",
    "FLOAT": "double",
    "DATETIME": "timestamp_ntz",
    "STRING": "string",
}


def warehouse_type(data_type: DataType) -> str:
    """Return the warehouse type for a Spark type."""
    if isinstance(data_type, IntegralType):
        return "INT64"
    if isinstance(data_type, FractionalType):
        return "FLOAT"
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "DATETIME"
    return "STRING"


def get_warehouse_schema(df: DataFrame) -> dict[str, str]:
    """Map each column name to its warehouse type."""
    return {field.name: warehouse_type(field.dataType) for field in df.schema}


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast every column to bigint, double, timestamp_ntz or string, based only on its type.

    NaN becomes null, dates become midnight timestamps, and nested values are serialized as JSON.
    """
    log.info("warehouse types: %s", get_warehouse_schema(df))
    return df.select(
        *[_normalize_field(field).alias(field.name) for field in df.schema]
    )


def _normalize_field(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return F.to_json(value)
    target_type = SPARK_TYPES[warehouse_type(field.dataType)]
    return (
        nan_to_null(value.cast("double"))
        if target_type == "double"
        else value.cast(target_type)
    )


def discover_fields(df: DataFrame, by: str, json_column: str) -> DataFrame:
    """Infer field names and types from JSON arrays of objects.

    Returns one row per group and ``field_name``, with its non-null count as ``entries`` and the
    ``warehouse_type`` that fits all its values. Input that is not a JSON array is skipped.
    """
    objects = df.select(
        by, F.explode(parse_variant(json_column, "array<map<string,variant>>"))
    )
    fields = objects.select(by, F.explode("col").alias("field_name", "value"))
    # to_json keeps the quotes around strings, so only JSON numbers cast successfully.
    number = F.to_json("value").try_cast("double")
    fields = fields.filter(~F.is_variant_null("value")).withColumn("number", number)
    return fields.groupBy(by, "field_name").agg(
        F.count("*").alias("entries"),
        F.when(F.count("number") < F.count("*"), "STRING")
        .when(F.bool_and(F.col("number") == F.rint("number")), "INT64")
        .otherwise("FLOAT")
        .alias("warehouse_type"),
    )


def with_first_seen(fields: DataFrame, by: str) -> DataFrame:
    """Add ``first_<by>``, each field's earliest group, to the output of :func:`discover_fields`.

    ``is_new`` flags the field in that group, unless it is the earliest group overall.
    """
    first_seen_column = f"first_{by}"
    fields = materialize(fields)
    first_seen = with_group_aggregates(
        fields, ["field_name"], **{first_seen_column: F.min(by)}
    )
    earliest = fields.agg(F.min(by)).scalar()
    return first_seen.withColumn(
        "is_new", (F.col(first_seen_column) == F.col(by)) & (F.col(by) > earliest)
    )
