"""Tests for strict parsing of JSON and XML bodies. The malformed bodies are synthetic test data."""

from __future__ import annotations

from xml.etree import ElementTree

import pytest

from queueframe.functions.json_body import with_json_fields, with_json_object
from queueframe.functions.xml_body import parse_invoice
from queueframe.payloads.bracketed import relay_unwrap, row_text_parse
from queueframe.payloads.checked import with_validated_fields
from queueframe.payloads.invoices import invoice_xml_ingest
from queueframe.payloads.orders import line_totals
from queueframe.payloads.profile import profile_fields
from queueframe.storage.quarantine import Quarantine
from queueframe.streaming.orders import order_payment_match
from tests.support import (
    frame,
    message,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_tables,
)

JSON_CASES = {
    '{"n":1,"s":"x"}': (True, 1, "x"),
    ' \n{ "s" : "", "n" : -0 }\t': (True, 0, ""),
    '{"n":9223372036854775807}': (True, 2**63 - 1, None),
    '{"n":9223372036854775808}': (True, None, None),
    '{"n":1.0,"s":1}': (True, None, None),
    '{"n":1e2,"s":null}': (True, None, None),
    '{"n":"1","s":["x"]}': (True, None, None),
    '{"N":1,"inner":{"n":1}}': (True, None, None),
    '{"n":1,"n":2,"s":"x","s":false}': (True, 2, None),
    '{"\\u006e":3}': (True, 3, None),
    "{}": (True, None, None),
    '{"n":1} x': (False, None, None),
    '{"n":1}]': (False, None, None),
    '{"n":1},{"n":2}': (False, None, None),
    '{"n":1},0] ': (False, None, None),
    '{"n":1': (False, None, None),
    '{"n":1,}': (False, None, None),
    "{'n':1}": (False, None, None),
    '{"n":01}': (False, None, None),
    '{"n":NaN}': (False, None, None),
    '{"s":"raw\nline break"}': (False, None, None),
    '[{"n":1}]': (False, None, None),
    "1": (False, None, None),
    "": (False, None, None),
    None: (False, None, None),
}


def test_json_field_extraction_requires_valid_object_and_matching_type(spark):
    bodies_df = frame(spark, [(body,) for body in JSON_CASES], "content string")
    parsed_rows = collect_rows(with_json_fields(bodies_df, "n bigint, s string"))
    assert {body: tuple(rest) for body, *rest in parsed_rows} == JSON_CASES


def test_filter_on_json_fields_parses_each_body_once(spark):
    bodies_df = spark.range(1).selectExpr("string(id) AS content")
    plan = (
        with_json_fields(bodies_df, "a bigint, b string")
        .filter("a > 1 AND b > ''")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("parseJson") == 1


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"order_id":1,"lines":1,"lines":[{"sku":"a","sku":"b","qty":2,"unit_cents":3}]}'
    messages_df = frame(spark, [message("1", body)])
    assert set(collect_rows(line_totals(messages_df))) == {("b", 1, 2, 6)}
    assert set(collect_rows(profile_fields(messages_df), "field", "json_type")) == {
        ("order_id", "number"),
        ("lines", "array"),
    }


def test_duplicate_json_key_uses_last_value_in_streaming(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        messages=[message("1", '{"order_id":1,"total_cents":2,"total_cents":3}')],
    )
    assert set(collect_rows(order_payment_match(spark, data_dir))) == {
        (1, 3, 0, 0, "unpaid")
    }


def test_line_total_is_null_on_bigint_overflow(spark):
    line = f'{{"sku":"a","qty":{2**62},"unit_cents":4}}'
    assert set(
        collect_rows(
            line_totals(
                frame(spark, [message("1", f'{{"order_id":1,"lines":[{line}]}}')])
            )
        )
    ) == {("a", 1, 2**62, None)}


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (
            '<invoice no="1"><buyer> A &amp; B\n</buyer><item cents="5"/><item cents="-2"/></invoice>',
            ("1", "A & B", 2, 3),
        ),
        (
            '<?xml version="1.0" encoding="ISO-8859-1"?>\n<invoice><buyer>é</buyer></invoice>\n',
            (None, "é", 0, 0),
        ),
        ('<invoice no=""><buyer/><buyer>second</buyer></invoice>', ("", None, 0, 0)),
        (
            "<invoice><buyer><![CDATA[<a>]]><b>c</b></buyer></invoice>",
            (None, "<a>c", 0, 0),
        ),
        (
            '<invoice><item/><item cents="1.5"/><item cents="1234567890123"/><item cents="٣"/></invoice>',
            (None, None, 4, 0),
        ),
        (
            '<invoice><x><item cents="1"/><buyer>deep</buyer></x><Item cents="1"/></invoice>',
            (None, None, 0, 0),
        ),
        ('<!DOCTYPE invoice [<!ENTITY a "b">]><invoice>&a;</invoice>', None),
        ("<invoice>&unknown;</invoice>", None),
        ("<Invoice/>", None),
        ("<invoice/><invoice/>", None),
        ("<invoice/>trailer", None),
        ("<invoice><buyer>", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_invoice(document, expected):
    assert parse_invoice(document) == expected


def test_invoice_ingest_matches_elementtree_reference(spark, folder):
    data_dir = get_sample_data_dir("sf0.01")
    bodies = run_sql(
        "SELECT DISTINCT message_id, content FROM messages WHERE queue = 'queue://invoices' AND body_kind = 'text'",
        data_dir,
    )
    expected, malformed = set(), set()
    for message_id, content in collect_rows(bodies):
        try:
            root = ElementTree.fromstring(content or "")
        except ElementTree.ParseError:
            expected.add((message_id, False, None, None, None, None))
            malformed.add((message_id, content))
            continue
        cents = [item.get("cents") for item in root.findall("item")]
        total = sum(int(value) for value in cents if value.lstrip("-").isdigit())
        expected.add(
            (
                message_id,
                True,
                root.get("no"),
                root.findtext("buyer", "").strip() or None,
                len(cents),
                total,
            )
        )
    assert sorted(
        collect_rows(invoice_xml_ingest(spark, data_dir, folder)).elements()
    ) == sorted(expected)
    assert malformed
    assert (
        set(
            collect_rows(
                Quarantine(spark, f"{folder}/quarantine").read(),
                "message_id",
                "content",
            )
        )
        == malformed
    )


@pytest.mark.parametrize(
    ("job", "destination"),
    [(row_text_parse, "queue://exports"), (relay_unwrap, "topic://invoices.relay")],
)
def test_malformed_row_text_is_quarantined_once(
    spark, tmp_path, folder, job, destination
):
    bodies = {"fits": "[1,a,0.50,b,c]", "short": "[1,a]", "null": None}
    data_dir = write_tables(
        tmp_path,
        messages=[
            message(message_id, body, destination)
            for message_id, body in bodies.items()
        ]
        * 2,
    )
    job(spark, data_dir, folder)
    job(spark, data_dir, folder)
    quarantined_df = Quarantine(spark, f"{folder}/quarantine").read()
    assert collect_rows(quarantined_df, "message_id", "content") == {
        ("short", "[1,a]"): 1,
        ("null", None): 1,
    }


def test_session_disallowing_duplicate_keys_raises_without_changing_config(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.set(config_key, "false")
    with pytest.raises(ValueError, match=config_key):
        with_json_object(spark.sql("SELECT '{}' AS content"))
    assert spark.conf.get(config_key) == "false"


def test_bodies_exceeding_parser_limits_get_distinct_rejection_reason(spark):
    cases = {
        "deep": (
            '{"n":1,"a":' + '[{"b":' * 550 + "1" + "}]" * 550 + "}",
            "beyond_limits",
        ),
        "long number": ('{"n":1,"a":' + "7" * 1100 + "}", "beyond_limits"),
        "long name": ('{"n":1,"' + "a" * 60_000 + '":1}', "beyond_limits"),
        "long value": ('{"n":1,"a":"' + "a" * 60_000 + '"}', None),
        "long and broken": ('{"n":1,"a":"' + "a" * 60_000 + '",}', "malformed"),
        "wide and broken": ('{"n":1,"a":[' + '{"b":"[7"},' * 2000 + "}", "malformed"),
        "null": (None, "malformed"),
    }
    messages_df = frame(
        spark, [message(message_id, body) for message_id, (body, _) in cases.items()]
    )
    reasons = collect_rows(
        with_validated_fields(messages_df, "n bigint", "n IS NOT NULL"),
        "message_id",
        "reason",
    )
    assert dict(reasons.keys()) == {
        message_id: reason for message_id, (_, reason) in cases.items()
    }
