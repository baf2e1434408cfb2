"""Serialize rows to the bracketed text format used by all writers: `[v1,v2,...]`.

Nulls are written as `null`, and nothing is quoted or escaped. The format matches a row's string
representation on the JVM. It is built from column expressions so that the data never leaves the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NULL_TEXT = "null"
LIST_PREFIX = "WrappedArray("
MAP_PREFIX = "Map("

# Doubles with a magnitude in this half-open range are formatted without an exponent.
_PLAIN_NOTATION_RANGE = (1e-3, 1e7)
_MAX_SIGNIFICANT_DIGITS = 17
# Base-10 exponent of the smallest positive double.
_MIN_DECIMAL_EXPONENT = -324


def row_text(df: DataFrame, *columns: str) -> Column:
    """Format each row of `df` as text, using all columns or only `columns` in the given order."""
    schema = df.schema
    fields = [schema[name] for name in columns] if columns else schema.fields
    return _format_struct(
        [
            format_value(F.col(_quote_identifier(field.name)), field.dataType)
            for field in fields
        ]
    )


def to_message_bodies(df: DataFrame) -> DataFrame:
    """Serialize each row into a single `content` column. Supports duplicate column names."""
    renamed_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return renamed_df.select(row_text(renamed_df).alias("content"))


def format_value(value: Column, dtype: DataType) -> Column:
    """Format a value of the given data type as text. The result is never null."""
    return F.coalesce(_format_or_null(value, dtype), F.lit(NULL_TEXT))


def parse_nullable_field(field: Column) -> Column:
    """Convert a field extracted from row text back to null if it is the string `null`."""
    return F.nullif(field, F.lit(NULL_TEXT))


def _format_or_null(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StructType():
            fields = [
                format_value(value[field.name], field.dataType)
                for field in dtype.fields
            ]
            return F.when(value.isNotNull(), _format_struct(fields))
        case ArrayType():
            return _format_collection(
                LIST_PREFIX,
                F.transform(value, lambda item: format_value(item, dtype.elementType)),
            )
        case MapType():
            return _format_collection(
                MAP_PREFIX,
                F.transform(
                    F.array_sort(F.map_keys(value)), _map_entry_formatter(value, dtype)
                ),
            )
        case BinaryType():
            return F.hex(value)
        case DoubleType():
            return _format_double(value)
        case TimestampType():
            epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            return _format_timestamp(
                F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
            )
        case TimestampNTZType():
            return _format_timestamp(value)
        case _:
            return value.cast("string")


def _map_entry_formatter(map_col: Column, dtype: MapType):
    return lambda key: F.concat(
        format_value(key, dtype.keyType),
        F.lit(" -> "),
        format_value(map_col[key], dtype.valueType),
    )


def _format_timestamp(timestamp_ntz: Column) -> Column:
    """Cast a timestamp to string, which trims trailing fractional zeros, and restore the `.0` for whole seconds."""
    text = timestamp_ntz.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def _format_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Before version 19, Java prints too many digits for some numbers in scientific notation, such as 2.0E23.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    plain_lower, plain_upper = _PLAIN_NOTATION_RANGE
    is_long_scientific = ((magnitude < plain_lower) | (magnitude >= plain_upper)) & (
        F.length(text) > _MAX_SIGNIFICANT_DIGITS
    )
    may_have_extra_digits = is_long_scientific | (
        (magnitude > 0) & (magnitude < sys.float_info.min)
    )
    parts = F.split(F.replace(magnitude.cast("string"), F.lit("."), F.lit("")), "E")
    shortest = _evaluate_once(
        parts,
        lambda pair: _shortest_round_trip_digits(
            magnitude, pair[0], pair[1].cast("int")
        ),
    )
    return F.when(
        may_have_extra_digits, F.concat(F.when(value < 0, "-").otherwise(""), shortest)
    ).otherwise(text)


def _shortest_round_trip_digits(
    magnitude: Column, digits: Column, exponent: Column
) -> Column:
    """Round `digits` both ways at increasing precision, nearest first, and return the first result that round-trips.

    Decimals of up to 15 digits are found at the first precision, zero-padded. The smallest doubles have fewer digits.
    """
    significand = F.rpad(digits, _MAX_SIGNIFICANT_DIGITS + 1, "0").cast("bigint")
    coarsest_place = F.greatest(
        exponent - (sys.float_info.dig - 1), F.lit(_MIN_DECIMAL_EXPONENT + 1)
    )

    def build_candidates(place: Column) -> Column:
        divisor = F.rpad(
            F.lit("1"), place - exponent + _MAX_SIGNIFICANT_DIGITS + 1, "0"
        ).cast("bigint")
        truncated = F.call_function("div", significand, divisor)
        round_up = (2 * (significand % divisor) >= divisor).cast("int")
        rounded_values = (truncated + round_up, truncated + 1 - round_up)
        return F.array(
            *(
                F.struct(value.cast("string").alias("digits"), place.alias("place"))
                for value in rounded_values
            )
        )

    def format_scientific(decimal: Column) -> Column:
        fraction = F.regexp_replace(
            F.concat(F.substr(decimal.digits, F.lit(2)), F.lit("0")), r"(?<=\d)0+$", ""
        )
        power = decimal.place + F.length(decimal.digits) - 1
        return F.concat_ws(
            "",
            F.left(decimal.digits, F.lit(1)),
            F.lit("."),
            fraction,
            F.lit("E"),
            power,
        )

    candidates = F.flatten(
        F.transform(F.sequence(coarsest_place, coarsest_place - 2), build_candidates)
    )
    matches = F.filter(
        candidates,
        lambda decimal: F.concat_ws("E", decimal.digits, decimal.place).cast("double")
        == magnitude,
    )
    return _evaluate_once(F.get(matches, 0), format_scientific)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _format_struct(fields: list[Column]) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))


def _format_collection(prefix: str, elements: Column) -> Column:
    return F.concat(F.lit(prefix), F.array_join(elements, ", "), F.lit(")"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
