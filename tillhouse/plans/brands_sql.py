"""DuckDB reference SQL for the brand queries."""

from tillhouse.plans.dimensions_sql import UPDATED_BRANDS
from tillhouse.plans.shared_sql import (
    PAIRS,
    PRODUCTS,
    SALES,
    build_feed_sales_ctes,
    json_integer,
    slot_start_sql,
    build_query,
    total,
)

_REVENUE_SORT_ORDER = "amount DESC, trademark_id NULLS LAST"

_STATS = (
    *SALES,
    *PRODUCTS,
    f"""stats AS (
    SELECT {slot_start_sql("create_time")} AS stat_time, tm_id AS trademark_id, tm_name AS trademark_name,
        {total("final_detail_amount")} AS amount
    FROM sales LEFT JOIN products USING (sku_id) GROUP BY ALL)""",
    f"""hours AS (
    SELECT date_trunc('hour', stat_time) AS hour_start, trademark_id, trademark_name,
        count(*) AS window_count, {total("amount")} AS amount
    FROM stats GROUP BY ALL)""",
)

TOP_BRANDS = build_query(
    f"""
    SELECT row_number() OVER (ORDER BY {_REVENUE_SORT_ORDER})::INT AS rank_no, *
    FROM (
        SELECT trademark_id, trademark_name, {total("amount")} AS amount FROM stats
        WHERE stat_time BETWEEN '2024-06-15 10:00:00' AND '2024-06-18 20:00:00' GROUP BY ALL)
    QUALIFY rank_no <= 10""",
    _STATS,
)

BRAND_WINDOWS = build_query("SELECT * FROM stats", _STATS)

BRAND_HOURS = build_query("SELECT * FROM hours", _STATS)

HOURLY_TOP_BRANDS = build_query(
    f"""
    SELECT hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY {_REVENUE_SORT_ORDER})::INT AS rank_no,
        trademark_id, trademark_name, amount
    FROM hours QUALIFY rank_no <= 3""",
    _STATS,
)

MAXWELL_BRAND_REVENUE = build_query(
    f"""
    SELECT dt, trademark_id, tm_name AS trademark_name, count(*) AS line_count,
        {total("final_detail_amount")} AS amount
    FROM (
        SELECT s.*, if(v.seq IS NULL, k.tm_id, v.tm_id) AS trademark_id
        FROM feed_sales s LEFT JOIN sku_info k ON k.id = s.sku_id
        LEFT JOIN (SELECT *, {json_integer("tm_id")} AS tm_id FROM maxwell WHERE table_name = 'sku_info') v
            ON v.row_id = s.sku_id AND v.arrived_at < s.line_at
        QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY v.seq DESC) = 1)
    LEFT JOIN new_base_trademark ON id = trademark_id
    GROUP BY ALL""",
    build_feed_sales_ctes("maxwell", "insert"),
    UPDATED_BRANDS,
)

REPURCHASE = build_query(
    """
    SELECT tm_id AS trademark_id, tm_name AS trademark_name, count(*) AS buyers,
        count(*) FILTER (purchases > 1) AS repeat_buyers, repeat_buyers / buyers AS rate
    FROM (
        SELECT tm_id, tm_name, user_id, count(DISTINCT order_id) AS purchases
        FROM pairs LEFT JOIN products USING (sku_id) WHERE user_id IS NOT NULL GROUP BY ALL)
    GROUP BY tm_id, tm_name""",
    PAIRS,
    PRODUCTS,
)

EXACT_BRAND_BUYERS = build_query(
    """
    SELECT tm_id AS trademark_id, dt, count(*) AS line_count, count(DISTINCT user_id) AS buyers
    FROM pairs JOIN products USING (sku_id)
    WHERE user_id IS NOT NULL AND dt IS NOT NULL AND tm_id IS NOT NULL
    GROUP BY GROUPING SETS ((tm_id, dt), (tm_id))""",
    PAIRS,
    PRODUCTS,
)
