"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.semantic`."""

from tillflow.plans.dashboard_sql import EXACT_TOTALS, FLOAT_TOTALS
from tillflow.plans.federated_sql import BOTH_STORES

_MEASURES = f"{FLOAT_TOTALS}, avg(total_amount) AS avg_basket"

SEMANTIC_LOAD_REQUEST = f"""
SELECT timestamp::DATE AS date, store_type, category, {_MEASURES} FROM {BOTH_STORES}
WHERE timestamp::DATE BETWEEN '2025-02-17' AND '2025-03-18' AND region IN ('HN', 'HCM')
GROUP BY 1, 2, 3
"""

SEMANTIC_ALL_DIMENSIONS = f"""
SELECT date_trunc('month', timestamp)::DATE AS month, region, category, store_type, product_name,
    {_MEASURES}
FROM {BOTH_STORES} GROUP BY 1, 2, 3, 4, 5
"""

SEMANTIC_LOCAL_TIME_GRAINS = f"""
SELECT grain, date_trunc(grain, timestamp + INTERVAL 7 HOUR)::DATE AS period_start, {_MEASURES}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {BOTH_STORES})
WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

SEMANTIC_DASHBOARD_REFRESH = f"""
WITH sales AS {BOTH_STORES}, overall AS (SELECT {_MEASURES} FROM sales)
SELECT 'revenue_by_category' AS panel, category AS label, sum(total_amount) AS value,
    sum(total_amount) / (SELECT nullif(revenue, 0) FROM overall) AS share
FROM sales GROUP BY 2
UNION ALL SELECT 'revenue_by_region', region, sum(total_amount), NULL FROM sales GROUP BY 2
UNION ALL SELECT 'revenue', NULL, revenue, NULL FROM overall
UNION ALL SELECT 'transactions', NULL, tx_count, NULL FROM overall
UNION ALL SELECT 'units', NULL, units_sold, NULL FROM overall
UNION ALL SELECT 'avg_basket', NULL, avg_basket, NULL FROM overall
"""

SEMANTIC_PREAGGREGATE_REFRESH = f"""
SELECT date_trunc('hour', timestamp) AS hour, region, category, {_MEASURES}
FROM {BOTH_STORES} GROUP BY 1, 2, 3
"""

SEMANTIC_PREAGGREGATE_SERVING = f"""
WITH afterwards AS (
    FROM {BOTH_STORES} WHERE store = 'cold' OR timestamp >= '2024-12-18 11:30:00'
    UNION ALL BY NAME FROM pos_landing
)
SELECT 'before' AS stage, region, category, {_MEASURES} FROM {BOTH_STORES} GROUP BY 2, 3
UNION ALL SELECT 'after', region, category, {_MEASURES} FROM afterwards GROUP BY 2, 3
"""

SEMANTIC_ROLLUP_ROUTING = f"""
WITH asked AS (
    SELECT 'by_category' AS request, category AS label, 'rollup' AS served_from, *
    FROM pos_transactions
    UNION ALL SELECT 'by_store_type', store_type, 'raw', * FROM pos_transactions
    UNION ALL
    SELECT 'by_day', timestamp::DATE::VARCHAR, 'rollup', * FROM pos_transactions WHERE region = 'HN'
    UNION ALL
    SELECT 'by_region_last_hour', region, 'raw', * FROM pos_transactions
    WHERE timestamp BETWEEN '2025-03-18 10:30:00' AND '2025-03-18 11:30:00'
)
SELECT request, label, served_from, {EXACT_TOTALS}, avg(total_amount) AS avg_basket
FROM asked GROUP BY 1, 2, 3
"""
