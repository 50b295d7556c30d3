"""DuckDB reference SQL for the order queries."""

from tillhouse.plans.shared_sql import (
    ARRIVAL_ORDER,
    CHANGED_ROWS,
    FIRST_ORDERS,
    LINES,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDERS,
    PRODUCTS,
    PROVINCES,
    USERS,
    with_utc_timestamps,
    json_integer,
    slot_start_sql,
    build_query,
    text,
    json_timestamp,
    total,
)

_AMOUNT = total("final_total_amount", "final_total_amount >= 0")

_ORDER_CHANGES = (
    *CHANGED_ROWS,
    f"""order_changes AS (
    SELECT row_id AS id, op, seq, arrived_at, {ORDER_FIELDS}
    FROM maxwell WHERE table_name = 'order_info' AND row_id IS NOT NULL)""",
)

_PROMOTIONS = (
    *CHANGED_ROWS,
    """first_inserts AS (
    SELECT * FROM canal_inserts WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq, pos) = 1)""",
    f"""promotions AS (
    SELECT row_id AS activity_id, {text("activity_name")} AS activity_name,
        {text("activity_type")} AS activity_type, {text("activity_desc")} AS activity_desc,
        {json_timestamp("start_time")} AS start_time, {json_timestamp("end_time")} AS end_time
    FROM first_inserts WHERE table_name = 'activity_info')""",
    f"""links AS (
    SELECT row_id AS link_id, {json_integer("activity_id")} AS activity_id,
        {json_integer("order_id")} AS order_id, {json_timestamp("create_time")} AS create_time
    FROM first_inserts WHERE table_name = 'activity_order')""",
)

ENRICHED_ORDERS = build_query(
    f"""
    SELECT id, {ORDER_COLUMNS}, create_time::DATE AS create_date,
        strftime(create_time, '%H') AS create_hour, live_flag AS if_first_order, province_name,
        province_area_code, province_iso_code, user_age_group, user_gender
    FROM headers JOIN flags ON id = order_id
    LEFT JOIN provinces USING (province_id) LEFT JOIN users USING (user_id)""",
    FIRST_ORDERS,
    PROVINCES,
    USERS,
)

ENRICHED_LINES = build_query(
    """
    SELECT id, order_id, sku_id, order_price, sku_num, sku_name, create_time,
        products.* EXCLUDE (sku_id)
    FROM lines LEFT JOIN products USING (sku_id)""",
    LINES,
    PRODUCTS,
)

FIRST_ORDER_FLAGS = build_query(
    """
    SELECT id, user_id, create_time, true_flag AS if_first_order
    FROM headers JOIN flags ON id = order_id""",
    FIRST_ORDERS,
)

USER_STATUS = build_query(
    "SELECT user_id, '1' AS if_consumed FROM headers JOIN flags ON id = order_id WHERE true_flag = '1'",
    FIRST_ORDERS,
)

FLAGS_AFTER_HISTORY = build_query(
    f"""
    SELECT id, user_id, create_time, in_history,
        (user_id IS NOT NULL AND NOT in_history AND row_number() OVER (
            PARTITION BY user_id ORDER BY {ARRIVAL_ORDER}) = 1)::INT::VARCHAR AS if_first_order
    FROM (
        SELECT *, coalesce(user_id IN (SELECT user_id FROM order_info), false) AS in_history
        FROM order_changes WHERE op = 'insert' AND create_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) = 1)""",
    _ORDER_CHANGES,
)

MISFLAGGED_FIRST_ORDERS = build_query(
    """
    SELECT user_id, live.id AS flagged_order_id, live.create_time AS flagged_create_time,
        earliest.id AS true_order_id, earliest.create_time AS true_create_time
    FROM (SELECT * FROM headers JOIN flags ON id = order_id WHERE live_flag = '1') live
    JOIN (SELECT * FROM headers JOIN flags ON id = order_id WHERE true_flag = '1') earliest
        USING (user_id)
    WHERE live.id <> earliest.id""",
    FIRST_ORDERS,
)

FIRST_AND_REPEAT_TOTALS = build_query(
    f"""
    SELECT create_time::DATE AS dt, true_flag AS if_first_order, count(*) AS order_count,
        count(DISTINCT user_id) AS buyer_count, {_AMOUNT} AS amount
    FROM headers JOIN flags ON id = order_id GROUP BY ALL""",
    FIRST_ORDERS,
)

UNPAID_ORDERS = build_query(
    f"""
    SELECT id, {ORDER_COLUMNS}, out_trade_no, order_comment, parent_order_id
    FROM headers WHERE order_status = '1001'""",
    ORDERS,
)

STATUS_LOG = build_query(
    """
    SELECT *, operate_time::DATE AS dt
    FROM (
        SELECT id AS order_id, 'created' AS kind, '1001' AS order_status, create_time AS operate_time
        FROM headers
        UNION ALL
        SELECT id, 'changed', order_status, operate_time FROM headers)
    WHERE operate_time IS NOT NULL""",
    ORDERS,
)

PAYMENTS = build_query(
    """
    SELECT id AS order_id, user_id, out_trade_no, final_total_amount AS total_amount,
        coalesce(operate_time, create_time) AS payment_time
    FROM headers
    WHERE order_status = '1002' AND DATE '2024-06-18' IN (create_time::DATE, operate_time::DATE)""",
    ORDERS,
)

ORDER_FAMILIES = build_query(
    f"""
    SELECT id, root_id, depth, family_size, family_amount
    FROM headers LEFT JOIN descent USING (id)
    LEFT JOIN (
        SELECT root_id, count(*) AS family_size, {_AMOUNT} AS family_amount
        FROM descent JOIN headers USING (id) GROUP BY root_id) USING (root_id)""",
    ORDERS,
    (
        """descent AS (
        SELECT id, id AS root_id, 0 AS depth FROM headers
        WHERE parent_order_id IS NULL OR parent_order_id NOT IN (SELECT id FROM headers)
        UNION ALL
        SELECT h.id, root_id, depth + 1 FROM descent d JOIN headers h ON h.parent_order_id = d.id)""",
    ),
)

FREQUENT_PAIRS = build_query(
    """
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.baskets AS orders_a,
        b.baskets AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets HAVING count(*) >= 3""",
    LINES,
    (
        """items AS (
        SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
        FROM (SELECT DISTINCT order_id, sku_id FROM lines)
        WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)""",
    ),
)

PROMOTION_LINKS = build_query(
    "SELECT * FROM links LEFT JOIN promotions USING (activity_id)", _PROMOTIONS
)

PROMOTION_TOTALS = build_query(
    f"""
    SELECT activity_id, activity_name, count(order_id) AS order_count,
        count(DISTINCT user_id) AS buyer_count, {_AMOUNT} AS amount,
        {total("benefit_reduce_amount", "benefit_reduce_amount >= 0")} AS discount
    FROM promotions LEFT JOIN (
        SELECT * FROM (SELECT DISTINCT activity_id, order_id FROM links)
        JOIN (SELECT row_id AS order_id, {ORDER_FIELDS} FROM first_inserts
            WHERE table_name = 'order_info') USING (order_id)) USING (activity_id)
    GROUP BY activity_id, activity_name""",
    _PROMOTIONS,
)

EXPIRED_ORDERS = build_query(
    """
    SELECT id AS order_id, user_id, final_total_amount, expire_time
    FROM (
        SELECT *, expire_time + INTERVAL 600 SECOND AS deadline FROM order_changes WHERE op = 'insert'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) = 1) o
    WHERE order_status = '1001'
        AND deadline < (SELECT max(arrived_at) FROM messages WHERE topic = 'maxwell')
        AND NOT EXISTS (
            SELECT 1 FROM order_changes u
            WHERE u.id = o.id AND u.op = 'update' AND u.order_status IN ('1002', '1003')
                AND u.arrived_at <= o.deadline AND u.operate_time <= o.expire_time)""",
    _ORDER_CHANGES,
)

LINE_THROUGHPUT = build_query(
    f"""
    SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count
    FROM (
        SELECT order_id, {slot_start_sql("arrived_at")} - to_seconds(unnest([0, 5, 10, 15])) AS window_start
        FROM lines)
    GROUP BY window_start""",
    LINES,
)

EXACT_SKU_TRAFFIC = f"""
    SELECT arrival_day, sku_id, sum(count(*)) OVER (PARTITION BY arrival_day)::BIGINT AS day_rows,
        count(*) AS sku_rows
    FROM (SELECT arrived_at::DATE AS arrival_day, sku_id FROM {with_utc_timestamps("order_detail", "arrived_at")})
    WHERE sku_id IS NOT NULL GROUP BY arrival_day, sku_id"""

ORDER_MILESTONES = build_query(
    f"""
    SELECT order_id, arg_max_null(create_time, seq) AS create_time, arg_max_null(order_status, seq) AS order_status,
        arg_max(op = 'delete', seq) AS deleted,
        min(operate_time) FILTER (states.order_status = '1002') AS paid_time,
        min(operate_time) FILTER (states.order_status = '1003') AS cancelled_time,
        min(operate_time) FILTER (states.order_status = '1004') AS done_time,
        min(operate_time) FILTER (states.order_status = '1005') AS refunding_time,
        min(operate_time) FILTER (states.order_status = '1006') AS refunded_time
    FROM (
        SELECT id AS order_id, -1e30::HUGEINT AS seq, 'export' AS op, {ORDER_COLUMNS} FROM headers
        UNION ALL
        SELECT row_id, seq, op, {ORDER_FIELDS} FROM maxwell
        WHERE table_name = 'order_info' AND row_id IS NOT NULL
            AND op IN ('insert', 'bootstrap-insert', 'update', 'delete')) AS states
    GROUP BY order_id""",
    ORDERS,
    CHANGED_ROWS,
)
