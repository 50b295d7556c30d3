"""DuckDB reference SQL for the queries on joined order lines."""

from tillhouse.plans.shared_sql import (
    LINE_ARRIVAL_ORDER,
    FIRST_ORDERS,
    WITHIN_JOIN_WAIT,
    IN_WINDOW,
    PAIRS,
    PRODUCTS,
    PROVINCES,
    SALES,
    USERS,
    CteBlock,
    build_allocation_cte,
    build_query,
    total,
)

_ALLOCATION_COLUMNS = """order_detail_id, order_id, sku_id, sku_price, sku_num, dt,
    final_detail_amount, closes_order"""
_LIST_AMOUNT = total("order_price::DECIMAL(26, 2) * sku_num", "order_price >= 0")

_BUFFERED = (*PAIRS, f"buffered AS (SELECT * FROM pairs WHERE {WITHIN_JOIN_WAIT})")
_STREAMED = (
    *_BUFFERED,
    build_allocation_cte("streamed", "buffered", LINE_ARRIVAL_ORDER),
)
_WINDOW_PAIR_CTES = (*PAIRS, f"nearby AS (SELECT * FROM pairs WHERE {IN_WINDOW})")
_WINDOWED = (
    *_WINDOW_PAIR_CTES,
    build_allocation_cte("windowed", "nearby", LINE_ARRIVAL_ORDER),
)


def _build_wide_table_query(
    lines_cte: str,
    flag_column: str,
    ctes: CteBlock,
    amount: str = "final_detail_amount,",
) -> str:
    select_sql = f"""
    SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_num,
        sku_name, benefit_reduce_amount, feight_fee, original_total_amount, final_total_amount,
        {amount} {flag_column} AS if_first_order, province_name, province_area_code, user_age_group,
        user_gender, dt, products.* EXCLUDE (sku_id)
    FROM {lines_cte} JOIN flags USING (order_id) LEFT JOIN provinces USING (province_id)
    LEFT JOIN users USING (user_id) LEFT JOIN products USING (sku_id)"""
    return build_query(select_sql, ctes, FIRST_ORDERS, PROVINCES, USERS, PRODUCTS)


ALLOCATED_LINES = build_query(f"SELECT {_ALLOCATION_COLUMNS} FROM sales", SALES)

STREAM_ALLOCATED_LINES = build_query(
    f"SELECT {_ALLOCATION_COLUMNS} FROM streamed", _STREAMED
)

REBUILT_WIDE_ROWS = _build_wide_table_query("sales", "true_flag", SALES)

WINDOWED_WIDE_ROWS = _build_wide_table_query("windowed", "live_flag", _WINDOWED)

BUFFERED_WIDE_ROWS = _build_wide_table_query(
    "buffered", "live_flag", _BUFFERED, amount=""
)

PAIRS_IN_WINDOW = _build_wide_table_query(
    "nearby", "live_flag", _WINDOW_PAIR_CTES, amount=""
)

UNMATCHED_ROWS = build_query(
    """
    SELECT 'header' AS side, id, id AS order_id, arrived_at FROM headers
    WHERE id NOT IN (SELECT order_id FROM buffered)
    UNION ALL
    SELECT 'line', id, order_id, arrived_at FROM lines
    WHERE id NOT IN (SELECT order_detail_id FROM buffered)""",
    _BUFFERED,
)

REPAIRED_LINES = build_query(
    """
    SELECT s.order_detail_id, s.order_id, s.dt, if(o.dt IS NULL, 'added', 'changed') AS action,
        o.final_detail_amount AS old_amount, s.final_detail_amount AS new_amount
    FROM sales s LEFT JOIN streamed o USING (order_detail_id)
    WHERE o.dt IS NULL OR o.final_detail_amount IS DISTINCT FROM s.final_detail_amount""",
    SALES,
    _STREAMED,
)

AMOUNT_MISMATCHES = build_query(
    f"""
    SELECT h.id AS order_id, CASE
        WHEN NOT coalesce(final_total_amount >= 0 AND benefit_reduce_amount >= 0
            AND original_total_amount >= 0 AND feight_fee >= 0, false) THEN 'bad_amount'
        WHEN final_total_amount <> original_total_amount - benefit_reduce_amount + feight_fee
            THEN 'bad_total'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN good_lines < line_count THEN 'bad_line'
        WHEN lines_total <> original_total_amount THEN 'lines_differ' END AS problem,
        line_count, lines_total, original_total_amount, final_total_amount
    FROM headers h JOIN (
        SELECT h.id, count(l.id) AS line_count, {_LIST_AMOUNT} AS lines_total,
            count(sku_num) FILTER (order_price >= 0) AS good_lines
        FROM headers h LEFT JOIN lines l ON l.order_id = h.id GROUP BY h.id) USING (id)
    WHERE problem IS NOT NULL""",
    PAIRS,
)

JOIN_LOSSES = build_query(
    f"""
    SELECT line_at::DATE AS arrival_day,
        CASE WHEN header_at IS NULL THEN 'no_header' WHEN {IN_WINDOW} THEN 'in_window'
            WHEN {WITHIN_JOIN_WAIT} THEN 'in_buffer' ELSE 'too_late' END AS outcome,
        count(*) AS line_count, {_LIST_AMOUNT} AS list_amount
    FROM (
        SELECT order_price, sku_num, l.arrived_at AS line_at, h.arrived_at AS header_at
        FROM lines l LEFT JOIN headers h ON h.id = l.order_id)
    GROUP BY ALL""",
    PAIRS,
)

SORTED_ARRIVAL_GAPS = build_query(
    """
    SELECT header_at::DATE AS arrival_day,
        list_sort(list(abs(epoch_us(line_at) - epoch_us(header_at)) // 1000)) AS gaps
    FROM pairs GROUP BY ALL""",
    PAIRS,
)
