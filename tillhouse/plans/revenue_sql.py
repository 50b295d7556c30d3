"""DuckDB reference SQL for the revenue queries."""

from tillhouse.plans.intake_sql import CURRENT_ORDERS
from tillhouse.plans.shared_sql import (
    HOLIDAY_OF_DT,
    LOGS,
    ORDER_FIELDS,
    ORDERS,
    PRODUCTS,
    PROVINCES,
    SALES,
    USERS,
    build_feed_sales_ctes,
    slot_start_sql,
    build_query,
    total,
)

_AMOUNT = total("final_detail_amount")
_UNITS = "sum(sku_num)::BIGINT AS sku_num"

_HOURLY_COMPARISON_CTES = (
    *LOGS,
    *SALES,
    f"""compared AS (
    SELECT metric, if(dt = '2024-06-18', 'today', 'yesterday') AS period, hr,
        value::DECIMAL(26, 2) AS value
    FROM (
        SELECT 'dau' AS metric, dt, hr, count(*) AS value FROM visits GROUP BY ALL
        UNION ALL
        SELECT 'order_amount', dt, strftime(create_time, '%H'), {_AMOUNT} FROM sales GROUP BY ALL)
    WHERE dt IN ('2024-06-17', '2024-06-18'))""",
)

DAILY_REVENUE = build_query(
    f"""
    SELECT dt, count(DISTINCT order_id) AS order_count, count(*) AS line_count, {_AMOUNT} AS sum_amount
    FROM sales GROUP BY dt""",
    SALES,
)

HOURLY_REVENUE = build_query(
    f"SELECT dt, strftime(create_time, '%H') AS hr, {_AMOUNT} AS am FROM sales GROUP BY ALL",
    SALES,
)

REVENUE_BY_OUTCOME = build_query(
    f"""
    SELECT dt, CASE WHEN c.id IS NULL THEN 'deleted' WHEN c.order_status IN ('1002', '1004') THEN 'paid'
            WHEN c.order_status IN ('1005', '1006') THEN 'refunded'
            WHEN c.order_status = '1003' THEN 'cancelled' ELSE 'open' END AS outcome,
        count(DISTINCT order_id) AS order_count, {_AMOUNT} AS amount
    FROM sales LEFT JOIN ({CURRENT_ORDERS}) c ON c.id = order_id GROUP BY ALL""",
    SALES,
)

PROVINCE_SALES = build_query(
    f"""
    SELECT province_name, {_UNITS}, {_AMOUNT} AS amount
    FROM sales LEFT JOIN provinces USING (province_id) GROUP BY province_name""",
    SALES,
    PROVINCES,
)

TOP_PRODUCTS = build_query(
    f"""
    SELECT category3_id,
        row_number() OVER (PARTITION BY category3_id ORDER BY amount DESC, spu_id)::INT AS rank_no,
        * EXCLUDE (category3_id)
    FROM (
        SELECT category3_id, category3_name, spu_id, spu_name, {_UNITS}, {_AMOUNT} AS amount
        FROM sales JOIN products USING (sku_id)
        WHERE category3_id IS NOT NULL AND spu_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= 3""",
    SALES,
    PRODUCTS,
)

REVENUE_CUBE = build_query(
    f"""
    SELECT grouping(province_name, user_age_group, user_gender, tm_id)::INT AS rolled_up,
        province_name, user_age_group, user_gender, tm_id, count(DISTINCT order_id) AS order_count,
        {_UNITS}, {_AMOUNT} AS amount
    FROM sales LEFT JOIN provinces USING (province_id) LEFT JOIN users USING (user_id)
    LEFT JOIN products USING (sku_id)
    GROUP BY CUBE (province_name, user_age_group, user_gender, tm_id) HAVING count(*) > 0""",
    SALES,
    PROVINCES,
    USERS,
    PRODUCTS,
)

DAILY_TOTALS_WITH_CALENDAR = build_query(
    f"""
    SELECT dt, dayofweek(dt)::INT + 1 AS week_day, {HOLIDAY_OF_DT} AS holiday_id, order_count, amount,
        lag(amount, 7) OVER (ORDER BY dt) AS amount_week_before
    FROM (
        SELECT dt, count(id) AS order_count, {total("final_total_amount")} AS amount
        FROM days LEFT JOIN kept USING (dt) GROUP BY dt)""",
    ORDERS,
    (
        "kept AS (SELECT *, create_time::DATE AS dt FROM headers WHERE final_total_amount >= 0)",
        """days AS (
        SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM kept)""",
    ),
)

DAILY_KPIS = build_query(
    f"""
    SELECT 'dau' AS id, '新增日活' AS name, count(*)::DECIMAL(26, 2) AS value
    FROM visits WHERE dt = '2024-06-18'
    UNION ALL
    SELECT 'new_mid', '新增设备', count(DISTINCT mid) FROM visits WHERE cohort_day = '2024-06-18'
    UNION ALL
    SELECT 'order_amount', '新增交易额', {_AMOUNT} FROM sales WHERE dt = '2024-06-18'""",
    LOGS,
    SALES,
)

HOURLY_COMPARISON = build_query("SELECT * FROM compared", _HOURLY_COMPARISON_CTES)

HOURLY_CHART = build_query(
    f"""
    SELECT metric, hr, {total("value", "period = 'today'")} AS today,
        {total("value", "period = 'yesterday'")} AS yesterday
    FROM (SELECT unnest(['dau', 'order_amount']) AS metric, printf('%02d', range) AS hr FROM range(24))
    LEFT JOIN compared USING (metric, hr)
    GROUP BY metric, hr""",
    _HOURLY_COMPARISON_CTES,
)

RUNNING_REVENUE = build_query(
    f"""
    SELECT DISTINCT dt, slot_start, count(*) OVER so_far AS orders_so_far,
        sum(final_total_amount) OVER so_far::DECIMAL(26, 2) AS amount_so_far
    FROM (SELECT *, create_time::DATE AS dt, {slot_start_sql("arrived_at")} AS slot_start FROM headers)
    WHERE dt IS NOT NULL AND final_total_amount >= 0
    WINDOW so_far AS (PARTITION BY dt ORDER BY slot_start)""",
    ORDERS,
)

CANAL_HOURLY_REVENUE = build_query(
    f"""
    SELECT dt, strftime(create_time, '%H') AS hr, count(DISTINCT order_id) AS order_count,
        count(*) AS line_count, {_AMOUNT} AS amount
    FROM feed_sales GROUP BY ALL""",
    build_feed_sales_ctes("canal", "INSERT"),
)

DAILY_OVERVIEW = build_query(
    f"""
    SELECT dt, count(log_id) AS logs, count(mid) AS dau, count(is_first) AS orders,
        count(*) FILTER (is_first) AS first_orders, count(order_detail_id) AS sold_lines,
        {_AMOUNT} AS order_amount, {_AMOUNT} AS brand_amount
    FROM (
        SELECT received_at::DATE AS dt, log_id FROM logs
        UNION ALL BY NAME SELECT dt, mid FROM visits
        UNION ALL BY NAME SELECT dt, order_detail_id, final_detail_amount FROM feed_sales
        UNION ALL BY NAME
        SELECT create_time::DATE AS dt, user_id IS NOT NULL AND row_number() OVER (
            PARTITION BY user_id ORDER BY {slot_start_sql("arrived_at")}, create_time, row_id) = 1 AS is_first
        FROM (SELECT row_id, arrived_at, {ORDER_FIELDS} FROM feed_inserts
            WHERE table_name = 'order_info')
        WHERE create_time IS NOT NULL)
    GROUP BY dt""",
    LOGS,
    build_feed_sales_ctes("maxwell", "insert"),
)
