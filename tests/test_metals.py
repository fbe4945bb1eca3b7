"""Test the conversion of metal closing prices against hand-calculated results."""

from datetime import date

from pyspark.sql.functions import lit

from lotfolio.operators.metals import (
    instruments_without_quotes,
    price_panel,
    refresh_period,
    unpivot_panel,
)
from lotfolio.plans.metals import metal_refresh
from tests.comparison import assert_same_table
from tests.tables import add_file, arrow_table, make_dataframe, collect_sorted
from tests.worked_examples import METALS, REFRESHED_METAL_PRICES

PERIOD = refresh_period(date(2024, 1, 30))
PANEL = {
    "quote_date": "date",
    "gold_eur_oz": "double",
    "silver_eur_oz": "double",
    "copper_eur_oz": "double",
}


def test_panel_keeps_dates_without_fx_rate_and_is_sorted_by_date(example):
    expected = """
        quote_date,gold_eur_oz,silver_eur_oz,copper_eur_oz
        2024-01-02,1600,20,
        2024-01-03,2010,,0.25
        2024-01-04,,,
    """
    panel = price_panel(
        example["instruments"], example["metal_quotes"], example["fx_rates"], PERIOD
    ).toArrow()
    assert_same_table(panel, arrow_table(PANEL, expected))
    assert [quote_date.day for quote_date in panel["quote_date"].to_pylist()] == [
        2,
        3,
        4,
    ]


def test_metal_without_quotes_has_null_column_and_is_reported(example):
    quotes = example["metal_quotes"].filter("ticker != 'SI=F'")
    panel = price_panel(example["instruments"], quotes, example["fx_rates"], PERIOD)
    assert collect_sorted(panel, "silver_eur_oz") == [(None,)] * 3
    assert collect_sorted(
        instruments_without_quotes(example["instruments"], quotes, PERIOD)
    ) == [("silver", "SI=F")]


def test_zero_fx_rate_returns_null_price(example):
    rates = example["fx_rates"].withColumn("rate", lit(0.0))
    panel = price_panel(example["instruments"], example["metal_quotes"], rates, PERIOD)
    assert collect_sorted(unpivot_panel(panel), "price") == [(None,)] * 9


def test_unpivot_accepts_arbitrary_price_columns(spark):
    schema = {"quote_date": "date", "tin 99.9_eur_oz": "double", "lead": "bigint"}
    panel = make_dataframe(
        spark, schema, "quote_date,tin 99.9_eur_oz,lead\n2024-01-02,0.75,2"
    )
    assert collect_sorted(unpivot_panel(panel), "metal", "price") == [
        ("lead", 2),
        ("tin 99.9", 0.75),
    ]
    assert collect_sorted(unpivot_panel(panel.select("quote_date"))) == []


def test_initial_load_of_default_metals_needs_only_quotes_and_fx_rates(spark, tmp_path):
    for name in ("metal_quotes", "fx_rates"):
        add_file(tmp_path, name, METALS[name])
    expected = make_dataframe(spark, "metal_prices", REFRESHED_METAL_PRICES).filter(
        "load_date = '2024-01-30'"
    )
    assert_same_table(metal_refresh(spark, tmp_path, use_defaults=True), expected)


def test_refresh_period_for_leap_day_starts_on_february_28():
    assert refresh_period(date(2024, 2, 29)).first == date(2021, 2, 28)
