"""Test gold ratio partitioning when there are too many metals for the session's shuffle partitions."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from lotfolio.functions.dates import Period
from lotfolio.operators.metal_analytics import gold_ratios
from tests.tables import collect_sorted


def test_partition_size_stays_bounded_with_many_metals(strained):
    metal_expr = "if(id = 0, 'gold', string(id)) AS metal"
    instruments = strained.range(801).selectExpr(
        metal_expr, "string(id) AS ticker", "1D AS unit_divisor"
    )
    date_expr = "explode(sequence(DATE '2024-01-01', DATE '2024-01-05')) AS quote_date"
    quotes = instruments.selectExpr(
        "1L AS seq", "ticker", date_expr, "if(metal = 'gold', 8D, 2D) AS close_price"
    )
    ratios = gold_ratios(
        instruments, quotes, Period(date(2024, 1, 1), date(2024, 1, 30))
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted(
            ratios.groupBy(spark_partition_id(), "z_score").count(), "count"
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 400
    assert collect_sorted(ratios.select("ratio").distinct()) == [(4,)]
