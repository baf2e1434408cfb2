"""Strict parsing of XML invoices.

Spark's XML functions either fail the job on a malformed document or accept one with the wrong root
element or trailing content, so this small parser runs in Python as an Arrow UDF.
"""

import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from queueframe.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

INVOICE_SCHEMA = "invoice_no string, buyer string, items int, total_cents bigint"

_CENTS_PATTERN = re.compile("-?[0-9]{1,12}")
_XML_WHITESPACE = " \t\r\n"


def invoice_fields(column: str) -> Column:
    """Parse `column` into an `INVOICE_SCHEMA` struct, which is null unless it is a well-formed invoice with no DTD."""
    return F.arrow_udf(_parse_batch, f"struct<{INVOICE_SCHEMA}>")(column)


def parse_invoice(
    document: str | None,
) -> tuple[str | None, str | None, int, int] | None:
    """Return the invoice number, first buyer, item count and total cents, or None if the document is not an invoice."""
    root = _parse_xml(document) if document else None
    if root is None or root.tag != "invoice":
        return None
    buyer = root.find("buyer")
    name = "" if buyer is None else "".join(buyer.itertext()).strip(_XML_WHITESPACE)
    prices = [item.get("cents", "") for item in root.findall("item")]
    return (
        root.get("no"),
        name or None,
        len(prices),
        sum(int(cents) for cents in prices if _CENTS_PATTERN.fullmatch(cents)),
    )


def _parse_batch(documents: pa.Array) -> pa.Array:
    fields = {
        "invoice_no": pa.string(),
        "buyer": pa.string(),
        "items": pa.int32(),
        "total_cents": pa.int64(),
    }
    return pa.array(
        [parse_invoice(document) for document in documents.to_pylist()],
        pa.struct(fields),
    )


def _parse_xml(document: str) -> Element | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = _reject_doctype
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _reject_doctype(*_declaration: object) -> None:
    """Reject DTDs to prevent file access through external entities (XXE) and unbounded entity expansion."""
    raise expat.ExpatError("document type declarations are not accepted")
