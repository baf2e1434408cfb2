"""Strict parsing of JSON message bodies.

`from_json` is too permissive for validating payloads: it ignores trailing text and coerces numbers
to strings. Bodies are parsed as VARIANT instead, which preserves each value's JSON type, and a
field is extracted only if it has the expected type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from queueframe.storage.workspace import get_or_set_conf

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Maps the first four letters of a VARIANT value's Spark type name to its JSON type.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


def looks_like_json_object(column: str = "content") -> str:
    """Return a cheap SQL predicate that every JSON object satisfies, for filtering out other bodies before parsing."""
    return rf"{column} RLIKE '^[ \\t\\r\\n]*\\{{'"


def with_json_object(
    df: DataFrame, column: str = "content", output_col: str = "body"
) -> DataFrame:
    """Add a VARIANT column that is null unless `column` contains exactly one well-formed JSON object.

    Duplicate keys take their last value. Spark supports this only through a session setting, so this
    function enables it if unset and raises `ValueError` if it is disabled. Spark's parser is also
    limited to 1,000 levels of nesting, 1,000 digits per number and 50,000 characters per key.
    """
    if (
        get_or_set_conf(df.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTING, "true").lower()
        != "true"
    ):
        raise ValueError(
            f"Reading JSON bodies needs {_ALLOW_DUPLICATE_KEYS_SETTING} to be true"
        )
    # The parser stops after the first value. To detect trailing text, wrap the body in an array with
    # its hash as a sentinel: the hash is the second element only if nothing else follows the value.
    wrapped = f"try_parse_json(concat('[', {column}, ',', xxhash64({column}), ']'))"
    is_single_value = f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({column})"
    # The explode prevents the optimizer from inlining the parse into every downstream filter and projection.
    parsed_df = df.selectExpr(
        "*",
        f"explode(array(IF({looks_like_json_object(column)}, {wrapped}, NULL))) AS _sealed",
    )
    return parsed_df.withColumn(
        output_col, F.expr(f"IF({is_single_value}, variant_get(_sealed, '$[0]'), NULL)")
    ).drop("_sealed")


def exceeds_parser_limits(column: str = "content") -> Column:
    """Check whether a brace-enclosed body exceeds the parser's limits on nesting depth, number length or key length."""
    # Replace strings with a placeholder. Those of 50,000 characters or more are kept to detect oversized keys.
    masked_json = F.regexp_replace(
        column, r'"(?:[^"\\]|\\.){0,49999}+"|("(?:[^"\\]++|\\.)*+")', "$1_"
    )
    brackets = F.regexp_replace(
        F.regexp_replace(masked_json, r"[^\[\]{}]+", ""), r"\[\]|\{\}", ""
    )
    has_outer_braces = F.expr(looks_like_json_object(column)) & F.col(column).rlike(
        r"\}\s*\z"
    )
    return has_outer_braces & (
        masked_json.rlike(r'"_\s*:|[:,\[]\s*-?[\d.]{1001}')
        | brackets.rlike(r"[\[{]{999}")
    )


def with_json_fields(df: DataFrame, schema: str, column: str = "content") -> DataFrame:
    """Add `well_formed` and the top-level `bigint` and `string` fields declared in `schema`.

    A field is null if it is missing or has a different JSON type.
    """
    extractors = {LongType(): json_integer, StringType(): json_string}
    fields = [
        extractors[f.dataType](F.col("_body"), f.name).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]
    parsed_df = with_json_object(df, column, "_body")
    return parsed_df.select(
        "*", F.expr("_body IS NOT NULL AS well_formed"), *fields
    ).drop("_body")


def json_integer(body: Column, field: str) -> Column:
    """Extract `field` if it is an unquoted 64-bit integer with no fraction or exponent; otherwise return null."""
    return _extract_typed_field(body, field, "BIGINT")


def json_string(body: Column, field: str) -> Column:
    """Extract `field` if it is a JSON string; otherwise return null."""
    return _extract_typed_field(body, field, "STRING")


def json_type(variant_expr: str) -> Column:
    """Return the JSON type of a SQL VARIANT expression: string, number, boolean, null, array or object."""
    cases = " ".join(
        f"WHEN '{prefix}' THEN '{type_name}'"
        for prefix, type_name in _JSON_TYPES.items()
    )
    return F.expr(
        f"CASE left(schema_of_variant({variant_expr}), 4) {cases} ELSE 'number' END"
    )


def _extract_typed_field(body: Column, field: str, sql_type: str) -> Column:
    path = f'$["{field}"]'
    type_matches = (
        F.schema_of_variant(F.try_variant_get(body, path, "variant")) == sql_type
    )
    return F.when(type_matches, F.try_variant_get(body, path, sql_type))
