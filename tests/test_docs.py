"""Check that every command, query, measure, mart table and column is documented."""

import re
from pathlib import Path

from tallyloom.catalog import get_all_queries
from tallyloom.cli.commands import COMMANDS
from tallyloom.dashboards.measures import MEASURES
from tallyloom.warehouse.storage import WarehouseFolders


def extract_documented_names(doc_path):
    return set(
        re.findall(
            r"`([\w-]+)`",
            (Path(__file__).parents[1] / doc_path).read_text(encoding="utf-8"),
        )
    )


def test_every_command_is_documented_in_readme():
    assert {
        command.__name__.replace("_", "-") for command in COMMANDS
    } <= extract_documented_names("README.md")


def test_every_query_and_measure_is_documented():
    assert {*get_all_queries(), *MEASURES} <= extract_documented_names(
        "docs/queries.md"
    )


def test_every_mart_table_and_column_is_documented(spark, messy_warehouse):
    for name, df in WarehouseFolders(spark, messy_warehouse).mart.read_all().items():
        assert {name, *df.columns} <= extract_documented_names("docs/mart.md")
