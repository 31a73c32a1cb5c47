"""DuckDB SQL equivalents of the plans in :mod:`tillflow.plans.topic`."""

from tillflow.plans.intake_sql import strict_json_object

BROKEN_MESSAGE_BUDGET = f"""
WITH checked AS (SELECT *, {strict_json_object("raw")} IS NULL AS is_broken FROM pos_messages)
SELECT topic_partition, date_trunc('hour', broker_time) AS hour, count(*) AS messages,
    count(*) FILTER (is_broken) AS broken, broken > 100 AS over_limit,
    (list(topic_offset ORDER BY topic_offset) FILTER (is_broken))[101] AS stop_offset
FROM checked GROUP BY 1, 2
"""

ENVELOPE_SCHEMA_DRIFT = f"""
WITH signed AS (
    SELECT broker_time, CASE WHEN json_type(doc, '$.schema.fields') = 'ARRAY' THEN coalesce(
        array_to_string([
            if(json_type(entry, '$.field') = 'VARCHAR', entry->>'field', '') || ':' ||
            if(json_type(entry, '$.type') = 'VARCHAR', entry->>'type', '')
            FOR entry IN json_extract(doc, '$.schema.fields[*]')
        ], ','), '') END AS signature
    FROM (SELECT *, {strict_json_object("raw")} AS doc FROM pos_messages) WHERE doc IS NOT NULL
)
SELECT signature, count(*) AS messages, min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    signature IS NOT DISTINCT FROM
        'transaction_id:string,pos_id:string,product_id:string,product_name:string,'
        || 'category:string,quantity:int32,unit_price:double,total_amount:double,'
        || 'region:string,store_type:string,timestamp:int64' AS is_standard
FROM signed GROUP BY 1
"""

INGEST_THROUGHPUT = """
WITH seconds AS (
    SELECT date_trunc('second', broker_time) AS moment, count(*) AS sent,
        coalesce(sum(strlen(raw)), 0) AS size
    FROM pos_messages GROUP BY 1
), minutes AS (
    SELECT date_trunc('minute', moment) AS minute, sum(sent)::BIGINT AS messages,
        sum(size)::BIGINT AS total_bytes, sum(sent) / 60 AS per_second, max(sent) AS peak_per_second
    FROM seconds GROUP BY 1
)
SELECT *, (sum(messages) OVER (ORDER BY minute))::BIGINT AS total_sent FROM minutes
"""

TOPIC_PARTITION_BALANCE = """
WITH steps AS (
    SELECT *, topic_offset - lag(topic_offset)
        OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step
    FROM pos_messages
)
SELECT topic_partition, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (step > 1) AS gap_count
FROM steps GROUP BY 1
"""

CONSUMER_LAG = """
WITH latest AS (
    SELECT consumer_group, date_trunc('hour', sample_time) AS hour, topic_partition,
        greatest(end_offset - committed_offset, 0) AS lag
    FROM offset_samples WHERE committed_offset IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY consumer_group, hour, topic_partition ORDER BY sample_time DESC) = 1
)
SELECT consumer_group, hour, count(*) AS partition_count, sum(lag)::BIGINT AS total_lag,
    max(lag) AS max_lag,
    first(topic_partition ORDER BY lag DESC, topic_partition) AS worst_partition,
    sum(lag) > 10000 AS breach
FROM latest GROUP BY 1, 2
"""

STORED_DELIVERY_AUDIT = """
WITH fates AS (
    SELECT topic_partition, coalesce(hot.copies, 0) AS stored, coalesce(aside.copies, 0) AS refused
    FROM run_messages
    LEFT JOIN (SELECT topic_partition, topic_offset, count(*) AS copies
        FROM run_hot_rows GROUP BY 1, 2) hot USING (topic_partition, topic_offset)
    LEFT JOIN (SELECT topic_partition, topic_offset, count(*) AS copies
        FROM run_quarantine GROUP BY 1, 2) aside USING (topic_partition, topic_offset)
)
SELECT topic_partition, count(*) AS messages, sum(stored)::BIGINT AS stored,
    sum(refused)::BIGINT AS quarantined, count(*) FILTER (stored + refused = 0) AS lost,
    count(*) FILTER (stored + refused > 1) AS doubled
FROM fates GROUP BY 1
"""
