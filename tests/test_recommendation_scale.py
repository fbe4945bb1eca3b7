"""Test that asset recommendations limit shuffle volume and do not depend on partitioning."""

from datetime import date

from lotfolio.models import recommendations
from tests.costs import measure_shuffles
from tests.tables import collect_sorted


def build_recommendations(spark):
    """Build recommendations for 300 accounts, where the first bought 70 of 90 assets and the rest up to three."""
    indices_expr = "sequence(0, if(id = 0, 69, id % 3))"
    asset_expr = f"explode(transform({indices_expr}, draw -> string((id + draw * (1 + id % 7)) % 90))) AS asset"
    trade_exprs = "TIMESTAMP_NTZ '2023-01-02 10:00:00' AS trade_ts", "1 AS quantity"
    buys = spark.range(300).selectExpr("id AS account_id", asset_expr, *trade_exprs)
    return recommendations.recommend_assets(buys, date(2024, 1, 1))


def test_does_not_shuffle_one_row_per_candidate(spark):
    assert measure_shuffles(build_recommendations(spark)).rows < 300 * 30


def test_rankings_are_independent_of_page_size_and_partitioning(
    spark, strained, monkeypatch
):
    expected = collect_sorted(build_recommendations(spark))
    monkeypatch.setattr(recommendations, "_PAGE_RANKS", 7)
    assert (
        len(expected) == 3000
        and collect_sorted(build_recommendations(strained)) == expected
    )
