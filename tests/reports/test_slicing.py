import pytest

from tallyloom.dashboards.detail import transaction_detail
from tallyloom.dashboards.measures import MEASURES
from tallyloom.dashboards.slicing import Selection, rollup_measures, slice_measures
from tallyloom.functions.dates import Period
from tallyloom.warehouse.storage import open_mart
from tallyloom.warehouse.tables import INVOICE_LINES, MOVEMENTS, ORDER_LINES
from tests.support.compare import assert_same_rows
from tests.support.exports import customer, ledger_entry, invoice, item, line, order
from tests.support.spark import collect_by_key, values


@pytest.fixture
def shop(mart):
    """Build a mart with a two-colour shirt invoiced at 100 and a button with no colour attribute invoiced at 1."""
    colours = [
        {
            "name": f"A{index}",
            "parent": "shirt",
            "attribute": "COLOUR",
            "attribute_value": colour,
        }
        for index, colour in enumerate(["CHALK", "CHALK", "SOOT"])
    ]
    return mart(
        customer_master=[customer(territory="North")],
        item_master=[item("shirt", brand="Own"), item("button")],
        item_variant_attribute=colours,
        sales_invoice=[
            invoice("V1", territory="West"),
            invoice("V2", customer="stranger"),
        ],
        sales_invoice_item=[
            line("L1", "V1", item_code="shirt", base_net_amount=100),
            line("L2", "V2", item_code="button", base_net_amount=1, warehouse="W2"),
        ],
        sales_order=[order()],
        sales_order_item=[line("L3", "O1", item_code="shirt", base_net_amount=300)],
        stock_ledger_entry=[ledger_entry("E1", item_code="button", actual_qty=5)],
    )


@pytest.mark.parametrize(
    ("colours", "revenue"),
    [
        (["CHALK", "SOOT"], 100),
        (["SOOT"], 100),
        ([None], 1),
        (["SOOT", None], 101),
        ([], None),
    ],
)
def test_attribute_filter_does_not_double_count_lines(shop, colours, revenue):
    assert values(
        slice_measures(
            shop, ["revenue_net"], [], Selection({"attribute.COLOUR": colours})
        )
    ) == [revenue]


def test_group_by_attribute_counts_line_under_each_value(shop):
    by_colour_df = slice_measures(shop, ["revenue_net"], ["attribute.COLOUR"])
    assert collect_by_key(by_colour_df, "colour", "revenue_net") == {
        "CHALK": 100,
        "SOOT": 100,
        None: 1,
    }


def test_attribute_rollup_subtotals_do_not_double_count_lines(shop):
    rollup_df = rollup_measures(
        shop, ["revenue_net"], ["item.brand", "attribute.COLOUR"]
    )
    assert set(values(rollup_df.filter("depth = 0 OR brand = 'Own'"))) == {
        (0, None, None, 101),
        (1, "Own", None, 100),
        (2, "Own", "CHALK", 100),
        (2, "Own", "SOOT", 100),
    }


def test_combines_measures_from_multiple_fact_tables(shop):
    result_df = slice_measures(
        shop, ["order_value", "inbound_qty", "revenue_net"], ["item.brand"]
    )
    assert set(values(result_df)) == {("Own", 300, None, 100), (None, None, 5, 1)}


def test_disambiguates_fact_and_dimension_columns_with_same_name(shop):
    result_df = slice_measures(
        shop,
        ["revenue_net"],
        ["territory", "customer.territory"],
        Selection(matched=["customer"]),
    )
    assert result_df.columns == ["territory", "customer_territory", "revenue_net"]
    assert values(result_df) == [("West", "North", 100)]


@pytest.mark.parametrize(
    ("measure", "field", "complaint"),
    [
        ("happiness", "company", "choose one or more measures"),
        ("revenue_net", "weather", "has no field weather"),
        ("revenue_net", "date.moon", "has no field date.moon"),
        ("revenue_net", "item.smell", "has no field item.smell"),
        ("inbound_qty", "customer.territory", "has no field customer.territory"),
    ],
)
def test_rejects_unknown_measures_and_fields(shop, measure, field, complaint):
    with pytest.raises(ValueError, match=complaint):
        slice_measures(shop, [measure], [field])


@pytest.mark.parametrize(
    ("fact", "levels"),
    [
        (INVOICE_LINES, ["customer.territory", "date.year"]),
        (ORDER_LINES, ["warehouse.company", "item.brand"]),
        (MOVEMENTS, ["date.fiscal_year", "voucher_type"]),
    ],
)
def test_each_rollup_level_matches_equivalent_group_by(
    spark, messy_export, fact, levels
):
    mart = open_mart(spark, messy_export)
    measures = [name for name in MEASURES if MEASURES[name].fact == fact]
    rollup_df = rollup_measures(mart, measures, levels)
    for depth in range(len(levels) + 1):
        grouped_df = slice_measures(mart, measures, levels[:depth])
        assert_same_rows(
            rollup_df.filter(rollup_df.depth == depth).select(grouped_df.columns),
            grouped_df,
        )


@pytest.mark.parametrize(
    ("year", "filters", "records"),
    [
        (2026, {}, {"L1", "L2", "L3", "E1"}),
        (2025, {}, set()),
        (2026, {"customers": ["C1"]}, {"L1", "L3"}),
        (2026, {"item_codes": ["button"]}, {"L2", "E1"}),
        (2026, {"item_codes": ["button"], "warehouses": ["W2"]}, {"L2"}),
    ],
)
def test_drill_through_filters(shop, year, filters, records):
    assert (
        set(values(transaction_detail(shop, Period.year(year), **filters), "record_id"))
        == records
    )
