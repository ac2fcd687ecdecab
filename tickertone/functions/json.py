"""Strict parsing of JSON from external services."""

from pyspark.sql import SparkSession

from tickertone.functions.numbers import finite_or_null, to_double
from tickertone.functions.sql import literal

# Maps each Spark SQL type to the JSON type it accepts, as reported by schema_of_variant.
_JSON_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to parse variants with duplicate keys, keeping the last value.

    JSON allows duplicate keys, but Spark rejects them by default and has no reader option for this.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strictly(text: str, data_type: str) -> str:
    """Parse the text as exactly one complete JSON value of the given type, or return null.

    On its own, ``from_json`` ignores anything after the first value, accepts a single object as an
    array and returns partial results for truncated documents. Wrapping the text in an envelope
    whose last field must parse successfully prevents all three.
    """
    envelope = (
        f"""concat('{{"items":[', {text}, '],"size":', octet_length({text}), '}}')"""
    )
    schema = literal(f"items array<{data_type}>, size int, damage string")
    options = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                     'columnNameOfCorruptRecord', 'damage')"""
    is_valid = f"doc.damage IS NULL AND doc.size = octet_length({text}) AND size(doc.items) = 1"
    return (
        f"transform(array(from_json({envelope}, {schema}, {options})), "
        f"doc -> CASE WHEN {is_valid} THEN doc.items[0] END)[0]"
    )


def cast_variant_strict(variant: str, data_type: str) -> str:
    """Cast a variant to a scalar type, or return null on a JSON type mismatch, e.g. "7" to int."""
    json_type = f"schema_of_variant({variant})"
    value = f"try_cast({variant} AS {data_type})"
    if data_type == "double":
        return f"CASE WHEN {json_type} NOT IN ('STRING', 'BOOLEAN') THEN {finite_or_null(value)} END"
    return f"CASE WHEN {json_type} = '{_JSON_TYPES[data_type]}' THEN {value} END"


def variant_to_number(variant: str) -> str:
    """Convert a variant holding a number or numeric string to a finite double."""
    parsed_string = to_double(cast_variant_strict(variant, "string"))
    return f"coalesce({cast_variant_strict(variant, 'double')}, {parsed_string})"
