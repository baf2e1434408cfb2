"""Ingest XML invoices into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import queue
from queueframe.functions.xml_body import INVOICE_SCHEMA, invoice_fields
from queueframe.messages import IS_TEXT, deduplicate_messages
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.quarantine import MALFORMED, QUARANTINE_COLUMNS, Quarantine
from queueframe.storage.workspace import cached, run_in_parallel, resolve_result_folder

INVOICES = queue("invoices")


def load_invoices(
    messages: DataFrame, invoices_table: AppendTable, quarantine: Quarantine, part: str
) -> None:
    """Parse each text message once, append valid invoices to `invoices_table` and quarantine the rest."""
    text_messages = deduplicate_messages(
        messages.filter(IS_TEXT).select(*QUARANTINE_COLUMNS)
    )
    with cached(
        text_messages.withColumn("invoice", invoice_fields("content"))
    ) as parsed:
        run_in_parallel(
            messages.sparkSession,
            lambda: invoices_table.append(
                parsed.filter("invoice IS NOT NULL").select("message_id", "invoice.*"),
                part,
            ),
            lambda: quarantine.add(parsed.filter("invoice IS NULL"), MALFORMED, part),
        )


def invoice_xml_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the `invoices` queue, and return the parsed invoices along with the messages that failed to parse."""
    output_dir = resolve_result_folder(
        spark, work_dir, "invoices", [table_path(data_dir, "messages")]
    )
    invoices_table = AppendTable(
        spark, f"{output_dir}/invoices", f"message_id string, {INVOICE_SCHEMA}"
    )
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    load_invoices(
        read_table(spark, data_dir, "messages").filter(INVOICES.matches()),
        invoices_table,
        quarantine,
        "all",
    )
    unparsed = quarantine.read().selectExpr("message_id", "false AS parsed")
    return unparsed.unionByName(
        invoices_table.read().withColumn("parsed", F.lit(True)),
        allowMissingColumns=True,
    )
