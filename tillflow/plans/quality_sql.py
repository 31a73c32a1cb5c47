"""DuckDB reference queries for :mod:`tillflow.plans.quality`, except approximate percentiles."""

from tillflow.plans.intake_sql import FIELDS
from tillflow.schemas import SALE_FIELDS, ACCEPTED_VALUES

AMOUNT_CONSISTENCY = """
SELECT transaction_id, pos_id, timestamp, total_amount,
    (quantity * unit_price::DECIMAL(20,2))::DECIMAL(20,2) AS expected_amount,
    (total_amount - expected_amount)::DECIMAL(20,2) AS difference
FROM pos_transactions WHERE difference != 0
"""

CATALOG_PRICE_CHECK = """
WITH stepped AS (
    SELECT *, round_even(unit_price / 500, 0)::BIGINT * 500 AS step_price FROM pos_transactions
)
SELECT product_id, count(*) AS tx_count, count(*) FILTER (unit_price != step_price) AS off_step,
    sum((step_price NOT BETWEEN min_price AND max_price)::INTEGER)::BIGINT AS out_of_range,
    sum(quantity * (step_price - unit_price))::DECIMAL(20,2) AS rounding_effect
FROM stepped LEFT JOIN product_catalog USING (product_id) GROUP BY 1
"""

REDELIVERY_REPORT = f"""
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT ({FIELDS})) AS versions,
    min(insert_time) AS first_insert, max(insert_time) AS last_insert,
    (sum(total_amount) - first(total_amount ORDER BY insert_time, total_amount))::DECIMAL(20,2)
        AS excess_revenue
FROM pos_transactions WHERE transaction_id != '' GROUP BY 1 HAVING count(*) > 1
"""

_FAILURE_CONDITIONS = {
    **{f"not_null_{name}": f"{name} IS NULL" for name in SALE_FIELDS},
    **{
        f"accepted_{name}": f"{name} NOT IN {values}"
        for name, values in ACCEPTED_VALUES.items()
    },
    "known_product_id": (
        "product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)"
    ),
    "unique_transaction_id": (
        "transaction_id IN (SELECT transaction_id FROM pos_history GROUP BY 1 HAVING count(*) > 1)"
    ),
}

DATA_TESTS = " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, count(*) AS failing_rows, count(*) = 0 AS passed "
    f"FROM pos_history WHERE {condition}"
    for name, condition in _FAILURE_CONDITIONS.items()
)

INGEST_LAG_SUMMARY = """
SELECT insert_time::DATE AS date, region, count(*) AS tx_count, min(lag) AS min_lag_ms,
    max(lag) AS max_lag_ms, avg(lag) AS avg_lag_ms, count(*) FILTER (lag >= 5000) AS breaches,
    breaches / tx_count AS breach_share
FROM (SELECT *, epoch_ms(insert_time) - epoch_ms(timestamp) AS lag FROM pos_transactions)
GROUP BY 1, 2
"""

LANDING_LAG = """
SELECT date_trunc('hour', landed_at) AS hour, count(DISTINCT file_id) AS files,
    count(*) AS tx_count, avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms,
    count(*) FILTER (lag >= 60000) AS slow_rows,
    count(DISTINCT file_id) FILTER (lag >= 60000) AS slow_files
FROM (SELECT *, epoch_ms(landed_at) - epoch_ms(timestamp) AS lag FROM pos_landing) GROUP BY 1
"""

LANDING_COMPLETENESS = """
WITH hot AS (SELECT transaction_id, timestamp FROM pos_transactions),
landed AS (SELECT transaction_id, timestamp FROM pos_landing),
marked AS (
    SELECT *, 'hot' AS kind FROM hot
    UNION ALL SELECT *, 'landed' FROM landed
    UNION ALL SELECT *, 'not_landed' FROM (FROM hot EXCEPT ALL FROM landed)
    UNION ALL SELECT *, 'not_in_hot' FROM (FROM landed EXCEPT ALL FROM hot)
)
SELECT date_trunc('hour', timestamp) AS hour, count(*) FILTER (kind = 'hot') AS hot_rows,
    count(*) FILTER (kind = 'landed') AS landed_rows,
    count(*) FILTER (kind = 'not_landed') AS not_landed,
    count(*) FILTER (kind = 'not_in_hot') AS not_in_hot
FROM marked GROUP BY 1
"""

QUERY_LATENCY_TARGETS = """
WITH targets(store_path, target_ms) AS (VALUES ('raw', 1000), ('rollup', 100), ('federated', 5000))
SELECT query_name, store_path, target_ms, count(*) AS attempts,
    count(*) - count(elapsed_ms) AS failures, max(elapsed_ms) AS max_ms,
    count(*) FILTER (elapsed_ms < target_ms) / count(*) AS share_in_time
FROM query_timings JOIN targets USING (store_path) WHERE attempt > 0 GROUP BY 1, 2, 3
"""

TERMINAL_LAST_SEEN = """
WITH respelled AS (
    SELECT ltrim(pos_id[5:], '0') AS digits,
        CASE WHEN regexp_full_match(pos_id, 'POS_[0-9]+')
            THEN 'POS_' || lpad(digits, greatest(length(digits), 4)::INTEGER, '0')
            ELSE pos_id END AS terminal, *
    FROM pos_landing WHERE pos_id IS NOT NULL
)
SELECT terminal AS pos_id, count(*) AS tx_count, max(timestamp) AS last_time,
    last(total_amount ORDER BY timestamp, file_id, row_no) FILTER (total_amount IS NOT NULL)
        AS last_amount,
    last(region ORDER BY timestamp, file_id, row_no) FILTER (region IS NOT NULL) AS last_region
FROM respelled GROUP BY 1
"""
