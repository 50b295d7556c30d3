"""DuckDB reference SQL for the database queries."""

from tillhouse.plans.shared_sql import SALES, with_utc_timestamps, build_query, total

STORED_SKUS = f"""
    SELECT id, spu_id, price, sku_name, tm_id, category3_id, create_time
    FROM {with_utc_timestamps("sku_info", "create_time")}"""

STORED_SALES_PER_DAY = build_query(
    f"""
    SELECT dt, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
        {total("final_detail_amount")} AS amount
    FROM sales GROUP BY dt""",
    SALES,
)
