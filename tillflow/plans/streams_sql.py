"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.streams`."""

from tillflow.plans.dashboard_sql import EXACT_TOTALS, FLOAT_TOTALS, REVENUE
from tillflow.plans.intake_sql import (
    FIELDS,
    FIELDS_WITH_MILLIS,
    HOT_MESSAGES,
    WELL_FORMED_MESSAGES,
)

LATEST_CHANGES = """(
    FROM pos_changes WHERE op IN ('c', 'u', 'd')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_seq DESC) = 1
)"""

HOT_INGEST_STREAM = f"""
SELECT topic_partition, topic_offset, {FIELDS},
    (year(timestamp) * 100 + month(timestamp))::INTEGER AS event_month
FROM {HOT_MESSAGES}
"""

LANDING_SINK_STREAM = f"""
SELECT strftime(timestamp, 'year=%Y/month=%m/day=%d/hour=%H') AS folder, {FLOAT_TOTALS},
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {WELL_FORMED_MESSAGES} GROUP BY 1
"""

DUAL_PATH_END_TO_END = f"""
WITH taken AS (
    SELECT region, category, total_amount AS hot, 0::DOUBLE AS cold
    FROM {HOT_MESSAGES} WHERE timestamp >= '2025-03-17 11:30:00'
    UNION ALL
    SELECT region, category, 0, total_amount
    FROM {WELL_FORMED_MESSAGES} WHERE timestamp < '2025-03-17 11:30:00'
)
SELECT region, category, sum(hot)::DECIMAL(20,2) AS hot_revenue, sum(cold) AS cold_revenue,
    hot_revenue + cold_revenue AS total_revenue, count(*) AS total_transactions
FROM taken GROUP BY 1, 2
"""

DEDUP_STREAM = f"""
SELECT topic_partition, topic_offset, {FIELDS_WITH_MILLIS} FROM {WELL_FORMED_MESSAGES}
QUALIFY transaction_id = '' OR row_number()
    OVER (PARTITION BY transaction_id ORDER BY broker_time, topic_partition, topic_offset) = 1
"""

CHANGE_APPLY_STREAM = f"""
WITH decided AS {LATEST_CHANGES}
SELECT *, NULL::BIGINT AS change_seq FROM pos_history ANTI JOIN decided USING (transaction_id)
UNION ALL
SELECT transaction_id, after_row.*, change_seq FROM decided WHERE op != 'd'
"""

HOURLY_ROLLUP_STREAM = f"""
SELECT date_trunc('hour', timestamp) AS hour, region, category, {EXACT_TOTALS}
FROM pos_transactions GROUP BY 1, 2, 3
"""

PRODUCT_ROLLUP_STREAM = f"""
SELECT timestamp::DATE AS date, category, product_id, max(product_name) AS product_name,
    {EXACT_TOTALS}
FROM pos_transactions GROUP BY 1, 2, 3
"""

LIVE_MINUTE_REVENUE_STREAM = f"""
SELECT date_trunc('minute', timestamp) AS minute, region, {REVENUE} AS revenue, count(*) AS tx_count
FROM pos_transactions WHERE insert_time <= timestamp + INTERVAL 10 MINUTE GROUP BY 1, 2
"""

LIVE_TOP_PRODUCTS_STREAM = f"""
WITH daily AS (
    SELECT timestamp::DATE AS date, product_name, {REVENUE} AS revenue
    FROM pos_transactions GROUP BY 1, 2
)
SELECT date,
    row_number() OVER (PARTITION BY date ORDER BY revenue DESC, product_name)::INTEGER AS place,
    product_name, revenue
FROM daily QUALIFY place <= 10
"""

FRESHNESS_ALERT_STREAM = """
WITH lags AS (SELECT *, epoch_ms(insert_time) - epoch_ms(timestamp) AS lag FROM pos_transactions)
SELECT date_trunc('minute', insert_time) AS minute, region,
    count(*) FILTER (lag > 30000) AS breaches, count(*) AS tx_count, max(lag) AS max_lag_ms
FROM lags GROUP BY 1, 2 HAVING breaches > 0
"""

SETTLED_MINUTES_STREAM = f"""
WITH judged AS (
    SELECT *, date_trunc('minute', timestamp) AS minute,
        CASE WHEN insert_time > timestamp + INTERVAL 10 MINUTE THEN 'late'
            WHEN minute + INTERVAL 1 MINUTE <= max(insert_time) OVER () - INTERVAL 10 MINUTE
                THEN 'settled'
            ELSE 'open' END AS state
    FROM pos_transactions
)
SELECT minute, region, {REVENUE} AS revenue, count(*) AS tx_count, state
FROM judged GROUP BY minute, region, state
"""

COLD_PATH_NEW_FIELDS = f"""
WITH coded AS (
    SELECT *, json_type(doc, '$.payload.promo_code') = 'VARCHAR' AND len(list_filter(
        json_extract(doc, '$.schema.fields[*]'),
        lambda entry: json_extract(entry, '$.field')::VARCHAR = '"promo_code"'
            AND json_extract(entry, '$.type')::VARCHAR = '"string"'
    )) > 0 AS has_code
    FROM {WELL_FORMED_MESSAGES}
)
SELECT date_trunc('hour', timestamp) AS hour,
    if(has_code, json_extract_string(doc, '$.payload.promo_code'), NULL) AS promo_code,
    {FLOAT_TOTALS}
FROM coded GROUP BY 1, 2
"""

TOPIC_DELAY_ALERT_STREAM = """
WITH samples AS (SELECT DISTINCT * FROM offset_samples), judged AS (
    SELECT consumer_group, topic_partition, sample_time,
        greatest(end_offset - committed_offset, 0) AS backlog,
        if(end_offset <= committed_offset, 0, epoch_ms(sample_time) - (
            SELECT epoch_ms(min(seen.sample_time)) FROM samples seen
            WHERE seen.consumer_group = own.consumer_group
                AND seen.topic_partition = own.topic_partition
                AND seen.end_offset > own.committed_offset
        )) AS delay_ms
    FROM samples own WHERE committed_offset IS NOT NULL
)
SELECT *, delay_ms > 30000 AS alert FROM judged
"""

DELIVERY_AUDIT = f"""
SELECT topic_partition, count(*) AS messages, count(doc) AS stored,
    count(*) - count(doc) AS quarantined, 0::BIGINT AS lost, 0::BIGINT AS doubled
FROM pos_messages LEFT JOIN {HOT_MESSAGES} USING (topic_partition, topic_offset) GROUP BY 1
"""
