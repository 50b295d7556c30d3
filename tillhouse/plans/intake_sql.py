"""DuckDB reference SQL for the ingestion queries."""

from tillhouse.plans.shared_sql import (
    CHANGED_ROWS,
    LOGS,
    MESSAGES,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDERS,
    json_integer,
    build_query,
    json_timestamp,
)

SPLIT_LOGS = build_query(
    """
    SELECT log_id, received_at::DATE AS archive_day,
        CASE WHEN doc IS NULL THEN 'rejected' WHEN is_start THEN 'start' ELSE 'event' END AS topic,
        body
    FROM logs""",
    LOGS,
)

ARCHIVED_LOGS = build_query(
    "SELECT log_id, received_at, body, received_at::DATE AS archive_day FROM logs", LOGS
)

LOG_QUALITY_COUNTS = build_query(
    """
    SELECT received_day, verdict, count(*) AS log_count
    FROM (
        SELECT received_at::DATE AS received_day, CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN mid IS NULL THEN 'no_device'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN row_number() OVER (PARTITION BY body ORDER BY received_at, log_id) > 1 THEN 'repeat'
            WHEN received_at > event_time + INTERVAL 24 HOUR THEN 'late'
            WHEN event_time > received_at THEN 'ahead'
            ELSE 'ok' END AS verdict
        FROM logs)
    GROUP BY ALL""",
    LOGS,
)

# The two routing queries omit the payload because equivalent JSON can be serialized in many ways.
ROUTED_MAXWELL_ROWS = build_query(
    """
    SELECT seq, 'ods_' || table_name AS out_topic, op, row_id,
        len(json_keys(data))::INT AS field_count
    FROM maxwell
    WHERE (table_name IN ('order_info', 'order_detail') AND op = 'insert')
        OR table_name IN ('base_province', 'user_info', 'sku_info', 'base_trademark',
            'base_category3', 'spu_info')""",
    CHANGED_ROWS,
)

ROUTED_CANAL_ROWS = build_query(
    """
    SELECT seq, pos, 'ods_' || table_name AS out_topic, row_id,
        len(json_keys(data))::INT AS field_count
    FROM canal_inserts""",
    CHANGED_ROWS,
)

RESUMED_MESSAGES = build_query(
    """
    SELECT seq, partition_no, arrived_at, body FROM messages WHERE topic = 'maxwell'
    QUALIFY coalesce(
        seq > max(seq) FILTER (arrived_at < '2024-06-30') OVER (PARTITION BY partition_no), true)""",
    MESSAGES,
)

DECODED_ORDERS = build_query(
    f"""
    SELECT v.*, o.* EXCLUDE (seq)
    FROM (
        SELECT seq, CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(len(json_keys(data)), 0) = 0 THEN 'no_data'
            WHEN {json_integer("id")} IS NULL THEN 'no_id'
            WHEN {json_timestamp("create_time")} IS NULL THEN 'no_time'
            ELSE 'ok' END AS verdict
        FROM envelopes WHERE topic = 'maxwell' AND (doc IS NULL OR table_name = 'order_info')) v
    LEFT JOIN (SELECT seq, op, row_id AS id, {ORDER_FIELDS} FROM maxwell) o
        ON o.seq = CASE WHEN verdict = 'ok' THEN v.seq END""",
    CHANGED_ROWS,
)

CURRENT_ORDERS = build_query(
    f"""
    SELECT * EXCLUDE (op)
    FROM (
        SELECT id, {ORDER_COLUMNS}, NULL::BIGINT AS last_seq, 'export' AS op FROM headers
        UNION ALL
        SELECT row_id, {ORDER_FIELDS}, seq, op FROM maxwell
        WHERE table_name = 'order_info' AND row_id IS NOT NULL
            AND op IN ('insert', 'bootstrap-insert', 'update', 'delete'))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seq DESC NULLS LAST) = 1
        AND op <> 'delete'""",
    ORDERS,
    CHANGED_ROWS,
)

FEED_DIFFERENCES = build_query(
    """
    SELECT table_name, row_id,
        count(*) FILTER (topic = 'maxwell') AS maxwell_count,
        count(*) FILTER (topic = 'canal') AS canal_count,
        CASE WHEN canal_count = 0 THEN 'only_maxwell' WHEN maxwell_count = 0 THEN 'only_canal'
            ELSE 'repeated' END AS verdict
    FROM changed
    WHERE row_id IS NOT NULL AND op = CASE topic WHEN 'maxwell' THEN 'insert' ELSE 'INSERT' END
    GROUP BY table_name, row_id
    HAVING maxwell_count <> 1 OR canal_count <> 1""",
    CHANGED_ROWS,
)

FIELD_PROFILE = build_query(
    """
    SELECT table_name, field_name, count(*) AS present_count,
        count(*) FILTER (json_type(data, '/' || field_name) = 'NULL') AS null_count,
        max(table_messages) - count(*) AS absent_count,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM (
        SELECT *, unnest(json_keys(data)) AS field_name
        FROM (SELECT *, count(*) OVER (PARTITION BY table_name) AS table_messages FROM maxwell))
    GROUP BY ALL""",
    CHANGED_ROWS,
)

PARTITION_LAG = build_query(
    f"""
    SELECT topic, partition_no, date_trunc('hour', arrived_at) AS hour_start,
        count(*) AS message_count, count(*) FILTER (lag > 600000) AS stalled_count,
        avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms
    FROM (
        SELECT *, try(epoch_ms(arrived_at) - {json_integer("ts", "doc")} * if(topic = 'maxwell', 1000, 1)) AS lag
        FROM envelopes)
    GROUP BY ALL""",
    CHANGED_ROWS,
)
