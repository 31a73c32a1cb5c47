"""DuckDB reference queries for :mod:`tillflow.plans.federated`.

DuckDB cannot reproduce invalid-byte repair or the approximate counts; those are tested in Python.
"""

_CUTOFF = "TIMESTAMP '2025-03-17 11:30:00'"

BOTH_STORES = """(
    SELECT * REPLACE (
        quantity::INTEGER AS quantity, unit_price::DOUBLE AS unit_price,
        total_amount::DOUBLE AS total_amount
    ), 'hot' AS store, total_amount AS hot_amount, NULL::DOUBLE AS cold_amount
    FROM (SELECT * EXCLUDE insert_time FROM pos_transactions)
    UNION ALL
    SELECT *, 'cold', NULL, total_amount FROM pos_history
)"""

_SPLIT_AT_CUTOFF = (
    f"(FROM {BOTH_STORES} WHERE (store = 'hot') = (timestamp >= {_CUTOFF}))"
)
_REVENUE_BY_STORE = """
SELECT region, category, coalesce(sum(hot_amount), 0)::DECIMAL(20,2) AS revenue_realtime,
    coalesce(sum(cold_amount), 0) AS revenue_historical,
    revenue_realtime + revenue_historical AS total_revenue, count(*) AS total_transactions
"""

FEDERATED_HOT_COLD = (
    f"{_REVENUE_BY_STORE} FROM {BOTH_STORES} GROUP BY 1, 2 ORDER BY total_revenue DESC"
)

FEDERATED_CUTOFF = f"{_REVENUE_BY_STORE} FROM {_SPLIT_AT_CUTOFF} GROUP BY 1, 2"

FEDERATED_RECENT_BY_REGION = f"""
SELECT region, sum(total_amount) AS total_revenue, count(*) AS total_transactions
FROM {_SPLIT_AT_CUTOFF} WHERE timestamp >= '2025-02-16 11:30:00' GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""

DAILY_TREND_30D = f"""
SELECT date, coalesce(sum(total_amount), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(timestamp) AS tx_count
FROM (SELECT DATE '2025-02-17' + range::INTEGER AS date FROM range(30))
LEFT JOIN {_SPLIT_AT_CUTOFF} ON timestamp::DATE = date GROUP BY 1
"""

REGION_REVENUE_GROWTH = f"""
SELECT region, coalesce(sum(hot_amount), 0)::DECIMAL(20,2) AS recent_revenue,
    coalesce(sum(cold_amount), 0) / 29 AS daily_baseline,
    CASE WHEN daily_baseline > 0 THEN recent_revenue / daily_baseline END AS growth_ratio
FROM {_SPLIT_AT_CUTOFF} WHERE timestamp >= '2025-02-16 11:30:00' GROUP BY 1
"""

UNIFIED_SALES_VIEW = (
    f"SELECT * EXCLUDE (hot_amount, cold_amount) FROM {_SPLIT_AT_CUTOFF}"
)

HOT_COLD_OVERLAP_AUDIT = f"""
WITH sales AS (
    SELECT min(timestamp)::DATE AS date, bool_or(store = 'hot') AS hot,
        bool_or(store = 'cold') AS cold, abs(max(hot_amount) - max(cold_amount)) AS gap
    FROM {BOTH_STORES} WHERE transaction_id != '' GROUP BY transaction_id
)
SELECT date, count(*) FILTER (NOT cold) AS hot_only, count(*) FILTER (NOT hot) AS cold_only,
    count(*) FILTER (hot AND cold) AS in_both,
    count(*) FILTER (hot AND cold AND coalesce(gap > 0.004, true)) AS amount_differs
FROM sales GROUP BY 1
"""
