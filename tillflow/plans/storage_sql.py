"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.storage`."""

from tillflow.plans.dashboard_sql import EXACT_TOTALS, FLOAT_TOTALS
from tillflow.plans.intake_sql import FIELDS

_MONTH = "(year(timestamp) * 100 + month(timestamp))::INTEGER"
_UNITS = "coalesce(sum(quantity), 0)::BIGINT"

WAREHOUSE_BOOTSTRAP = f"""
SELECT 'hot' AS table_name, count(*) AS row_count, count(DISTINCT {_MONTH}) AS partition_count,
    {_UNITS} AS units_sold
FROM pos_transactions
UNION ALL
SELECT 'hourly', count(DISTINCT (date_trunc('hour', timestamp), region, category)),
    count(DISTINCT {_MONTH}), {_UNITS}
FROM pos_transactions
UNION ALL
SELECT 'product', count(DISTINCT (timestamp::DATE, category, product_id)),
    count(DISTINCT {_MONTH}), {_UNITS}
FROM pos_transactions
UNION ALL
SELECT 'historical', count(*), count(DISTINCT (region, category)), {_UNITS} FROM pos_history
"""

HOT_RETENTION_EXPIRY = f"""
SELECT {_MONTH} AS event_month, count(*) FILTER (stays) AS rows_kept,
    count(*) FILTER (NOT stays) AS rows_expired,
    sum(if(stays, total_amount, 0))::DECIMAL(20,2) AS revenue_kept, count(*) AS rollup_tx_count
FROM (SELECT *, timestamp >= '2024-12-18 11:30:00' AS stays FROM pos_transactions) GROUP BY 1
"""

LANDING_HOUR_SCAN = """
SELECT year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month,
    day(timestamp)::INTEGER AS day, hour(timestamp)::INTEGER AS hour, region,
    count(*) AS tx_count, sum(total_amount) AS revenue
FROM pos_landing WHERE timestamp >= '2025-03-17 09:15:00' AND timestamp < '2025-03-18 04:45:00'
GROUP BY ALL
"""

HISTORY_PARTITION_SCAN = f"""
SELECT {_MONTH} AS event_month, category, store_type, {FLOAT_TOTALS}
FROM pos_history WHERE region = 'HN' AND category IN ('yogurt', 'drinking_yogurt') GROUP BY 1, 2, 3
"""

HISTORY_MERGE = f"""
WITH winners AS (
    SELECT {FIELDS} FROM pos_landing WHERE transaction_id != ''
    QUALIFY row_number()
        OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, file_id DESC, row_no DESC) = 1
)
SELECT *, 'history' AS origin FROM pos_history ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT *, 'landing' FROM winners
"""

HISTORY_SCHEMA_EVOLUTION = f"""
SELECT timestamp::DATE AS date, if(schema_version = 1, NULL, promo_code) AS promo_code,
    {FLOAT_TOTALS}
FROM pos_landing GROUP BY 1, 2
"""

HISTORY_PARTITION_EVOLUTION = f"""
WITH stored AS (
    SELECT {FIELDS}, false AS is_new FROM pos_history
    UNION ALL SELECT {FIELDS}, true FROM pos_landing
)
SELECT region, timestamp::DATE AS date, count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows, sum(total_amount) AS revenue
FROM stored WHERE timestamp::DATE BETWEEN '2025-03-01' AND '2025-03-18' GROUP BY 1, 2
"""

TABLE_AS_OF = f"""
WITH moments(as_of) AS (
    VALUES (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01'), (TIMESTAMP '2025-03-18 05:10:00')
)
SELECT as_of, region, {EXACT_TOTALS}, max(timestamp) AS newest_sale
FROM pos_transactions JOIN moments ON insert_time <= as_of GROUP BY 1, 2
"""

HISTORY_GAP_REPAIR = """
WITH missing AS (
    SELECT * REPLACE (total_amount::DOUBLE AS total_amount), true AS is_added FROM pos_transactions
    ANTI JOIN pos_history USING (transaction_id)
    WHERE timestamp < '2025-03-17 11:30:00' AND transaction_id != ''
)
SELECT timestamp::DATE AS date, region, category, count(is_added) AS rows_added,
    count(*) AS tx_count, sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units_sold
FROM (FROM pos_history UNION ALL BY NAME FROM missing) GROUP BY 1, 2, 3
"""
