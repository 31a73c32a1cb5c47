"""DuckDB reference queries for :mod:`tillflow.plans.marts`, except the forecast."""

from tillflow.plans.dashboard_sql import EXACT_TOTALS, FLOAT_TOTALS
from tillflow.plans.intake_sql import FIELDS
from tillflow.plans.streams_sql import CHANGE_APPLY_STREAM, LATEST_CHANGES

_BUSINESS_KEYS = (
    "transaction_id, pos_id, product_id, quantity, unit_price, total_amount, timestamp"
)
_CHECKED_UPLOADS = f"""(
    SELECT *, {_BUSINESS_KEYS.replace(",", " IS NULL OR")} IS NULL AS is_invalid
    FROM pos_uploads
    LEFT JOIN (SELECT DISTINCT {_BUSINESS_KEYS}, true AS is_online FROM pos_transactions) USING ({_BUSINESS_KEYS})
)"""

UPLOAD_INTAKE = f"""
SELECT upload_row_id, upload_id, CASE
    WHEN is_invalid THEN 'invalid'
    WHEN is_online THEN 'duplicate_online'
    WHEN row_number() OVER (PARTITION BY {_BUSINESS_KEYS} ORDER BY uploaded_at, upload_row_id) > 1
        THEN 'duplicate_upload'
    ELSE 'accepted' END AS status
FROM {_CHECKED_UPLOADS}
"""

UPLOAD_DEDUP_RATE = f"""
SELECT upload_id, count(*) AS row_count, count(*) FILTER (is_invalid) AS invalid_rows,
    count(is_online) AS online_duplicates, online_duplicates / row_count AS dedup_rate
FROM {_CHECKED_UPLOADS} GROUP BY 1
"""

CROSS_CHANNEL_DEDUP = f"""
WITH combined AS (
    SELECT {FIELDS}, 'online' AS channel, insert_time AS arrived_at FROM pos_transactions
    UNION ALL SELECT {FIELDS}, 'offline', uploaded_at FROM {_CHECKED_UPLOADS} WHERE NOT is_invalid
)
SELECT *, count(*) OVER (PARTITION BY {_BUSINESS_KEYS}) AS copies FROM combined
QUALIFY row_number() OVER (
    PARTITION BY {_BUSINESS_KEYS}
    ORDER BY channel DESC, arrived_at, product_name NULLS LAST, category NULLS LAST,
        region NULLS LAST, store_type NULLS LAST
) = 1
"""

STAR_SCHEMA_BUILD = f"""
SELECT date_trunc('month', timestamp)::DATE AS month,
    coalesce(product_catalog.category, 'unknown') AS category, region, store_type, {EXACT_TOTALS},
    count(DISTINCT product_id) AS products, count(DISTINCT pos_id) AS outlets
FROM pos_transactions LEFT JOIN product_catalog USING (product_id) GROUP BY 1, 2, 3, 4
"""

MART_INCREMENTAL_REFRESH = f"""
WITH corrected AS ({CHANGE_APPLY_STREAM}), touched AS (
    SELECT timestamp::DATE AS day
    FROM pos_history SEMI JOIN {LATEST_CHANGES} USING (transaction_id)
    UNION SELECT timestamp::DATE FROM corrected WHERE change_seq IS NOT NULL
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM date) AS refreshed
FROM (SELECT timestamp::DATE AS date, region, {FLOAT_TOTALS} FROM corrected GROUP BY 1, 2)
"""
