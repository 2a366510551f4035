"""Column expressions for JSON strings, maps, structs and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from millrace.functions import ColumnOrName, as_column, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse standard JSON as the given struct or array type; null if malformed or of another type.

    The fast typed parser cannot distinguish malformed JSON from a valid document with one
    mistyped field. Only the records it rejects fall back to the slower variant parser, which can,
    so a type mismatch nulls that field rather than the whole document.
    """
    text = as_column(text)
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        f"value {data_type}, unread string",
        _STRICT_JSON_OPTIONS,
    )
    typed_value = evaluate_once(
        parsed, lambda x: F.when(x["unread"].isNull(), x["value"])
    )
    return F.coalesce(typed_value, parse_variant(text, data_type))


def parse_variant(text: ColumnOrName, data_type: str) -> Column:
    """Like :func:`parse_json`, but use only the variant parser; faster for types with variants."""
    return F.try_variant_get(F.try_parse_json(text), "$", data_type)


def get_variant_field(value: ColumnOrName, key: str) -> Column:
    """Return field ``key`` of a variant object, or a scalar variant itself, as a string."""
    value = as_column(value)
    is_object = F.try_variant_get(value, "$", "map<string,variant>").isNotNull()
    field, scalar = (
        F.try_variant_get(value, path, "string") for path in (f"$['{key}']", "$")
    )
    return F.when(is_object, field).otherwise(scalar)


def get_nested_field(value: ColumnOrName, data_type: DataType, key: str) -> Column:
    """Get ``key`` from a map, struct or variant object; null if absent. Scalars pass through."""
    value = as_column(value)
    if isinstance(data_type, MapType):
        return F.try_element_at(value, F.lit(key))
    if isinstance(data_type, StructType):
        return value[key] if key in data_type.names else F.lit(None).cast("string")
    if isinstance(data_type, VariantType):
        return get_variant_field(value, key)
    return value


def concat_arrays(*arrays: ColumnOrName) -> Column:
    """Concatenate arrays. Unlike ``concat``, treat null arrays as empty."""
    return F.concat(*[F.coalesce(array, F.array()) for array in arrays])
