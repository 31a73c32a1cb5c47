"""DuckDB reference queries for :mod:`tillflow.plans.dashboard`."""

from tillflow.plans.federated_sql import BOTH_STORES

REVENUE = "sum(total_amount)::DECIMAL(20,2)"
VOLUMES = "sum(quantity)::BIGINT AS units_sold, count(*) AS tx_count"
EXACT_TOTALS = f"{REVENUE} AS revenue, {VOLUMES}"
FLOAT_TOTALS = f"sum(total_amount) AS revenue, {VOLUMES}"

_TODAY = "(FROM pos_transactions WHERE timestamp::DATE = DATE '2025-03-18')"
_LAST_HOUR = """(
    SELECT *, date_trunc('minute', timestamp) AS minute FROM pos_transactions
    WHERE timestamp BETWEEN '2025-03-18 10:30:00' AND '2025-03-18 11:30:00'
)"""

RT_REVENUE_TODAY = f"""
SELECT TIMESTAMP '2025-03-18 11:30:00' AS as_of, coalesce({REVENUE}, 0) AS revenue
FROM pos_transactions WHERE timestamp >= '2025-03-18'
"""

RT_TODAY_TILES = f"""
SELECT count(*) AS tx_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    round_even(avg(total_amount), 0)::BIGINT AS avg_basket,
    CASE WHEN avg_basket >= 900 THEN 'red' WHEN avg_basket >= 500 THEN 'yellow'
        WHEN avg_basket < 500 THEN 'green' END AS band
FROM {_TODAY}
"""

RT_REVENUE_BY_CATEGORY_SHARE = f"""
SELECT category, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS share
FROM (SELECT category, {REVENUE} AS revenue FROM {_TODAY} GROUP BY 1) ORDER BY revenue DESC
"""

SALES_BY_REGION_SHARE = f"""
SELECT region, revenue, tx_count, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
    tx_count / sum(tx_count) OVER () AS tx_share
FROM (SELECT region, {EXACT_TOTALS} FROM {_TODAY} GROUP BY 1)
"""

RT_TOP_PRODUCTS_TODAY = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, product_name)::INTEGER AS place, *
FROM (SELECT product_name, {REVENUE} AS revenue FROM {_TODAY} GROUP BY 1) QUALIFY place <= 10
"""

TOP_PRODUCTS_BY_UNITS = f"""
SELECT row_number() OVER (ORDER BY units_sold DESC, product_name)::INTEGER AS place, *
FROM (SELECT product_name, sum(quantity)::BIGINT AS units_sold FROM {_TODAY} GROUP BY 1)
QUALIFY place <= 10
"""

TOP_PRODUCTS_30D = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS place, *
FROM (
    SELECT product_id, {EXACT_TOTALS} FROM pos_transactions
    WHERE timestamp::DATE BETWEEN '2025-02-17' AND '2025-03-18' GROUP BY 1
)
QUALIFY place <= 10
"""

RT_REVENUE_PER_MINUTE_BY_REGION = f"""
SELECT minute, region, {REVENUE} AS revenue FROM {_LAST_HOUR} GROUP BY 1, 2 ORDER BY 1
"""

RT_REVENUE_PER_MINUTE_PIVOT = f"""
SELECT minute, COLUMNS(* EXCLUDE minute)::DECIMAL(20,2) FROM (
    SELECT minute,
        sum(total_amount) FILTER (region = 'HN') AS hn,
        sum(total_amount) FILTER (region = 'HCM') AS hcm,
        sum(total_amount) FILTER (region = 'DN') AS dn,
        sum(total_amount) FILTER (region = 'CT') AS ct,
        sum(total_amount) FILTER (region = 'HP') AS hp,
        sum(total_amount) FILTER (region = 'BD') AS bd,
        sum(total_amount) FILTER (region NOT IN ('HN', 'HCM', 'DN', 'CT', 'HP', 'BD'))
            AS other_regions
    FROM {_LAST_HOUR} GROUP BY 1
)
ORDER BY 1
"""

RT_TX_PER_MINUTE = f"""
SELECT minute, count(*) AS tx_count, count(*) / 60 AS tx_per_second
FROM {_LAST_HOUR} GROUP BY 1 ORDER BY 1
"""

REALTIME_DASHBOARD_REFRESH = f"""
WITH tiles AS ({RT_TODAY_TILES}), shown(panel, minute, label, value) AS (
    SELECT 'region_minute_revenue', minute, region, revenue FROM ({RT_REVENUE_PER_MINUTE_BY_REGION})
    UNION ALL SELECT 'minute_transactions', minute, NULL, tx_count FROM ({RT_TX_PER_MINUTE})
    UNION ALL SELECT 'revenue_today', NULL, NULL, revenue FROM ({RT_REVENUE_TODAY})
    UNION ALL SELECT 'transactions_today', NULL, NULL, tx_count FROM tiles
    UNION ALL SELECT 'units_today', NULL, NULL, units_sold FROM tiles
    UNION ALL SELECT 'avg_basket_today', NULL, NULL, avg_basket FROM tiles
    UNION ALL SELECT 'top_products', NULL, product_name, revenue FROM ({RT_TOP_PRODUCTS_TODAY})
    UNION ALL
    SELECT 'category_revenue', NULL, category, revenue FROM ({RT_REVENUE_BY_CATEGORY_SHARE})
)
SELECT panel, minute, label, value::DECIMAL(20,2) AS value FROM shown
"""

DASHBOARD_SQL_PANELS = f"""
WITH sales AS {BOTH_STORES}, overall AS (
    SELECT sum(total_amount) AS revenue, count(*)::DOUBLE AS transactions,
        sum(quantity)::DOUBLE AS units, avg(total_amount) AS avg_basket
    FROM sales
)
SELECT panel, minute AS time, label, value::DOUBLE AS value FROM ({REALTIME_DASHBOARD_REFRESH})
UNION ALL SELECT 'revenue_by_category', NULL, category, sum(total_amount) FROM sales GROUP BY 3
UNION ALL SELECT 'revenue_by_region', NULL, region, sum(total_amount) FROM sales GROUP BY 3
UNION ALL SELECT panel, TIMESTAMP '2025-03-18 11:30:00', NULL, value
FROM overall UNPIVOT INCLUDE NULLS (value FOR panel IN (revenue, transactions, units, avg_basket))
"""

LATEST_TRANSACTIONS = """
SELECT row_number() OVER (
        ORDER BY timestamp DESC, transaction_id, pos_id, product_id, product_name, category,
            quantity, unit_price, total_amount, region, store_type, insert_time
    )::INTEGER AS place, *, count(*) OVER () AS table_rows
FROM pos_transactions QUALIFY place <= 5
"""

REVENUE_BY_REGION = f"""
SELECT region, {REVENUE} AS revenue FROM pos_transactions GROUP BY 1 ORDER BY 2 DESC
"""

SALES_BY_CATEGORY = f"""
SELECT category, {REVENUE} AS revenue, sum(quantity)::BIGINT AS units_sold
FROM pos_transactions GROUP BY 1 ORDER BY 2 DESC
"""

RAW_ROLLUP_BENCHMARK = f"""
WITH answers(query_name, label, revenue, units_sold, tx_count) AS (
    SELECT 'SALES_BY_CATEGORY', category, revenue, units_sold, NULL FROM ({SALES_BY_CATEGORY})
    UNION ALL SELECT 'REVENUE_BY_REGION', region, revenue, NULL, NULL FROM ({REVENUE_BY_REGION})
    UNION ALL SELECT 'COUNT', NULL, NULL, NULL, count(*) FROM pos_transactions
)
SELECT query_name, unnest(['raw', 'rollup']) AS store_path, * EXCLUDE query_name FROM answers
"""

BENCHMARK_TIMING_SUMMARY = """
SELECT run_id, query_name,
    avg(elapsed_ms) FILTER (attempt > 0 AND store_path = 'row_store') AS row_store_ms,
    avg(elapsed_ms) FILTER (attempt > 0 AND store_path = 'raw') AS raw_ms,
    avg(elapsed_ms) FILTER (attempt > 0 AND store_path = 'rollup') AS rollup_ms,
    avg(elapsed_ms) FILTER (attempt > 0 AND store_path = 'federated') AS federated_ms,
    nullif(row_store_ms, 0) / nullif(rollup_ms, 0) AS speedup
FROM query_timings GROUP BY 1, 2
"""
