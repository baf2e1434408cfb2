"""Tests for serializing rows to text."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest

from queueframe.destinations import queue
from queueframe.functions.row_text import to_message_bodies, row_text
from queueframe.operators.envelopes import to_envelope
from tests.support import frame, collect_rows


def serialize_row(spark, *expressions):
    return to_message_bodies(spark.range(1).selectExpr(*expressions)).first().content


@pytest.mark.parametrize(
    ("expressions", "expected"),
    [
        (["1", "NULL", "'x,y'"], "[1,null,x,y]"),
        (["''", "true", "0.50BD", "DATE '2024-02-29'"], "[,true,0.50,2024-02-29]"),
        (
            [
                "TIMESTAMP '2024-11-03 04:00:00Z'",
                "TIMESTAMP_NTZ '2024-01-01 00:00:00.25'",
            ],
            "[2024-11-03 04:00:00.0,2024-01-01 00:00:00.25]",
        ),
        (
            ["1E7D", "5E-4D", "12D", "2E23D", "double('-inf')"],
            "[1.0E7,5.0E-4,12.0,2.0E23,-Infinity]",
        ),
        (["pow(2, 89)", "-1.6E-322D", "-0D"], "[6.189700196426902E26,-1.6E-322,-0.0]"),
        (
            ["array('gift', NULL)", "array()", "struct('Bakel', 3)", "X'0aff'"],
            "[WrappedArray(gift, null),WrappedArray(),[Bakel,3],0AFF]",
        ),
        (
            ["array(struct(NULL, array(1)), NULL)"],
            "[WrappedArray([null,WrappedArray(1)], null)]",
        ),
        (["map('b', NULL, 'a', array(1))"], "[Map(a -> WrappedArray(1), b -> null)]"),
        (["1 AS same", "2 AS same", "3 AS `a.b`"], "[1,2,3]"),
    ],
)
def test_serializes_values_to_expected_text(spark, expressions, expected):
    assert serialize_row(spark, *expressions) == expected


def test_scalar_serialization_matches_jvm_row_to_string(spark):
    df = spark.range(1).selectExpr(
        "-7L",
        "'a\\nb'",
        "1.5F",
        "0.1D",
        "-3.00BD",
        "false",
        "DATE '1999-12-31'",
        "NULL",
    )
    assert to_message_bodies(df).first().content == df._jdf.first().toString()


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000)]
    doubles += [
        float(f"{rng.randrange(1, 999)}e{rng.randrange(-30, 30)}") for _ in range(5_000)
    ]
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    doubles += [
        math.nextafter(power, direction)
        for power in powers
        for direction in (0, power, math.inf)
    ]
    doubles += [-5e-324 * multiplier for multiplier in range(1, 3_000)]
    df = frame(
        spark, [(value,) for value in doubles if math.isfinite(value)], "value double"
    )

    def count_significant_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    for value, text in collect_rows(df.select("value", row_text(df).alias("text"))):
        assert float(text[1:-1]) == value
        assert count_significant_digits(text[1:-1]) == count_significant_digits(
            repr(value)
        ), text


def test_envelope_mapping_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="absent"):
        to_envelope(
            spark.range(1), queue("q"), content="id", message_id="id", jms_type="absent"
        )
