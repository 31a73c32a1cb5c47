"""Approximate distinct counts and percentiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import query_export
from tests.rows import make_dataframe, make_sale
from tillflow.operators import federation
from tillflow.plans import federated, quality
from tillflow.plans.federated_sql import BOTH_STORES
from tillflow.schemas import COLD_SALE

EXPORT_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]

EXACT_DISTINCT_COUNTS_SQL = f"""
SELECT period, count(*),
    count(DISTINCT nullif(transaction_id, '')), count(DISTINCT nullif(pos_id, ''))
FROM (SELECT *, unnest([strftime(timestamp, '%Y-%m'), 'all']) AS period FROM {BOTH_STORES})
WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SORTED_LAGS_SQL = """
SELECT region, list_sort(list(epoch_ms(insert_time) - epoch_ms(timestamp)))
FROM pos_transactions GROUP BY 1
"""


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
def test_approx_distinct_counts_are_within_tolerance(spark, request, export):
    data_dir = request.getfixturevalue(export)
    estimates = sorted(federated.distinct_counts_approx(spark, data_dir).collect())
    for row, exact in zip(
        estimates, query_export(data_dir, EXACT_DISTINCT_COUNTS_SQL)[1], strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.03, abs=2)


def test_approx_distinct_counts_at_high_cardinality(spark):
    base_df = make_dataframe(spark, [make_sale()], COLD_SALE).drop("transaction_id")
    exploded_df = base_df.selectExpr(
        "*", "explode(transform(sequence(1, 300000), n -> 'sale ' || n))"
    )
    sales_df = exploded_df.withColumnRenamed("col", "transaction_id")
    row = federation.estimate_distinct_counts(
        federation.Stores(sales_df, sales_df)
    ).first()
    assert (row.row_count, row.active_terminals) == (600_000, 1)
    assert row.distinct_sales == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
def test_lag_percentiles_are_within_rank_tolerance(spark, request, export):
    data_dir = request.getfixturevalue(export)
    lags_by_region = dict(query_export(data_dir, SORTED_LAGS_SQL)[1])
    rows = quality.ingest_lag_percentiles(spark, data_dir).collect()
    assert sorted(row.region for row in rows) == sorted(lags_by_region)
    for region, count, *estimates in rows:
        lags = lags_by_region[region]
        tolerance = 0.001 * count + 1
        assert count == len(lags) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(lags, estimate) + 1
            max_rank = bisect_right(lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
