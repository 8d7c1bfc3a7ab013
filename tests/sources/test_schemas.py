import gzip
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.errors import MissingColumnsError
from tallyloom.sources.export import EXPORT_MAPPINGS, ExportSource
from tallyloom.sources.schemas import RAW_SCHEMAS, conform_to_raw_schema
from tallyloom.sources.text_extract import read_text_extract
from tests.support.compare import assert_same_rows
from tests.support.exports import write_as_text
from tests.support.spark import create_session_with_conf, values


def create_string_invoice_df(spark, **columns):
    record = dict.fromkeys(RAW_SCHEMAS["sales_invoice"].required.names) | columns
    return spark.createDataFrame(
        [record], ", ".join(f"{name} string" for name in record)
    )


@pytest.mark.parametrize("table", EXPORT_MAPPINGS)
def test_export_types_match_raw_schema(spark, sample_export, table):
    df = ExportSource(spark, sample_export).read(table)
    assert conform_to_raw_schema(df, table).dtypes == df.dtypes


def test_casts_strings_and_preserves_extra_columns(spark):
    df = create_string_invoice_df(
        spark,
        docstatus="1",
        due_date="2026-03-14",
        total_qty="1.500000000",
        note=" as is ",
    )
    typed_rows = values(
        conform_to_raw_schema(df, "sales_invoice"),
        "docstatus",
        "due_date",
        "total_qty",
        "note",
    )
    assert typed_rows == [(1, date(2026, 3, 14), Decimal("1.5"), " as is ")]


def test_missing_columns_are_reported_before_reading_rows(spark):
    with pytest.raises(
        MissingColumnsError,
        match="sales_invoice lacks required columns: docstatus, due_date",
    ):
        conform_to_raw_schema(
            create_string_invoice_df(spark).drop("due_date", "docstatus"),
            "sales_invoice",
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("docstatus", "one"),
        ("docstatus", "1.5"),
        ("due_date", "2026"),
        ("due_date", "2026-02-30"),
        ("modified", "2026-03-14 10:00:00.1234567"),
        ("total_qty", "1234567890123"),
        ("total_qty", "0.0000001"),
        ("total_qty", ""),
    ],
)
def test_invalid_or_lossy_cast_fails_job(spark, ansi, column, value):
    df = create_string_invoice_df(
        create_session_with_conf(spark, {"spark.sql.ansi.enabled": ansi}),
        **{column: value},
    )
    with pytest.raises(Exception, match=f"sales_invoice.{column} is not a"):
        conform_to_raw_schema(df, "sales_invoice").collect()


def test_casts_database_types_to_raw_schema(spark):
    db_columns = {
        "total_qty": F.lit(Decimal("0.123456789")),
        "is_return": F.lit(True),
        "due_date": F.expr("TIMESTAMP_NTZ '2026-03-14 23:30:00'"),
        "po_no": F.lit(17),
    }
    df = conform_to_raw_schema(
        create_string_invoice_df(spark).withColumns(db_columns), "sales_invoice"
    )
    assert values(df, *db_columns) == [
        (Decimal("0.123457"), 1, date(2026, 3, 14), "17")
    ]


@pytest.mark.parametrize("text_format", ["json", "csv"])
def test_text_extract_round_trip_is_lossless(spark, messy_export, target, text_format):
    invoices_df = (
        ExportSource(spark, messy_export)
        .read("sales_invoice")
        .withColumn("export_note", F.lit("nightly"))
    )
    write_as_text(invoices_df.select(sorted(invoices_df.columns)), target, text_format)
    assert_same_rows(
        read_text_extract(spark, target, "sales_invoice", text_format), invoices_df
    )


def test_reads_json_files_with_different_field_order(spark, tmp_path):
    record = {"name": "A1", "parent": "COLOUR", "attribute_value": "SOOT", "idx": 3}
    (tmp_path / "a.json").write_text(json.dumps(record))
    (tmp_path / "b.json").write_text(json.dumps(dict(reversed(record.items()))))
    df = read_text_extract(spark, str(tmp_path), "item_attribute_value")
    assert [row.asDict() for row in df.collect()] == [record, record]


def test_malformed_record_fails_read(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "a.json").write_text(
        '{"name": "A1", "parent": "SIZE", "attribute_value": "M"}\n{"name": "A2", "par'
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        read_text_extract(spark, str(tmp_path), "item_attribute_value").collect()


@pytest.mark.parametrize(
    "second_file", ['{"name": "A2", "attribute_value": "L"}', "{}\n{}"]
)
def test_file_missing_required_column_fails_before_reading_rows(
    spark, tmp_path, second_file
):
    (tmp_path / "a.json").write_text(
        '{"name": "A1", "parent": null, "attribute_value": "M"}'
    )
    (tmp_path / "b.json").write_text(second_file)
    with pytest.raises(
        MissingColumnsError, match="b.json lacks required columns: .*parent"
    ):
        read_text_extract(spark, str(tmp_path), "item_attribute_value")


def test_later_record_missing_required_field_fails_read(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"name": "A1", "parent": null, "attribute_value": "M"}\n{"name": "A2"}'
    )
    with pytest.raises(Exception, match="lacks the required column parent in .*a.json"):
        read_text_extract(spark, str(tmp_path), "item_attribute_value").collect()


def test_reads_csv_files_with_different_headers_and_compression(spark, tmp_path):
    (tmp_path / "first part.csv").write_text("name,parent,attribute_value\nA1,SIZE,M\n")
    (tmp_path / "second.csv.gz").write_bytes(
        gzip.compress(b"note,attribute_value,parent,name\nnew,L,SIZE,A2\n")
    )
    df = read_text_extract(spark, str(tmp_path), "item_attribute_value", "csv")
    assert sorted(values(df)) == [("A1", "SIZE", "M", None), ("A2", "SIZE", "L", "new")]


@pytest.mark.parametrize("text_format", ["json", "csv"])
def test_read_text_extract_triggers_no_spark_jobs(
    spark, messy_export, target, text_format
):
    write_as_text(
        ExportSource(spark, messy_export).read("sales_invoice"), target, text_format
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", target)
    read_text_extract(spark, target, "sales_invoice", text_format)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(target) == []
