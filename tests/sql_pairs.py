"""Map each query that has an exact expected result to its reference SQL."""

from tillhouse.plans import (
    brands,
    brands_sql,
    devices,
    devices_sql,
    dimensions,
    dimensions_sql,
    intake,
    intake_sql,
    orders,
    orders_sql,
    privacy,
    privacy_sql,
    revenue,
    revenue_sql,
    sales,
    sales_sql,
    search,
    search_sql,
)

SQL_BY_QUERY = {
    intake.log_intake_job: intake_sql.SPLIT_LOGS,
    intake.sink_log_archive: intake_sql.ARCHIVED_LOGS,
    intake.log_quality_report: intake_sql.LOG_QUALITY_COUNTS,
    intake.source_stream: intake_sql.RESUMED_MESSAGES,
    intake.json_decode: intake_sql.DECODED_ORDERS,
    intake.latest_by_key: intake_sql.CURRENT_ORDERS,
    intake.cdc_feed_reconcile: intake_sql.FEED_DIFFERENCES,
    intake.cdc_field_profile: intake_sql.FIELD_PROFILE,
    intake.cdc_partition_lag: intake_sql.PARTITION_LAG,
    dimensions.dim_province: dimensions_sql.CURRENT_PROVINCES,
    dimensions.dim_user: dimensions_sql.CURRENT_USERS,
    dimensions.dim_trademark: dimensions_sql.CURRENT_BRANDS,
    dimensions.dim_category3: dimensions_sql.CURRENT_CATEGORIES,
    dimensions.dim_spu: dimensions_sql.CURRENT_SPUS,
    dimensions.dim_sku: dimensions_sql.CURRENT_SKUS,
    dimensions.spu_from_skus: dimensions_sql.DERIVED_PRODUCTS,
    dimensions.dim_user_history: dimensions_sql.USER_VERSIONS,
    dimensions.dim_sku_history: dimensions_sql.SKU_VERSIONS,
    dimensions.detail_sku_as_of: dimensions_sql.LINES_WITH_SKU_VERSION,
    dimensions.dimension_miss_report: dimensions_sql.LOOKUP_MISSES,
    dimensions.dim_calendar: dimensions_sql.CALENDAR,
    dimensions.calendar_from_orders: dimensions_sql.CALENDAR_IN_USE,
    devices.dau_job: devices_sql.FIRST_LAUNCHES_BY_ARRIVAL,
    devices.dau_first_visit: devices_sql.EARLIEST_LAUNCHES,
    devices.dau_total: devices_sql.DAILY_DEVICES,
    devices.dau_hourly: devices_sql.HOURLY_DEVICES,
    devices.new_devices: devices_sql.NEW_DEVICES,
    devices.dau_breakdown: devices_sql.DEVICES_BY_FACET,
    devices.device_retention: devices_sql.RETENTION,
    devices.channel_conversion: devices_sql.CONVERSION,
    devices.stream_dau: devices_sql.HOURLY_DEVICES_ON_TIME,
    devices.stream_device_sessions: devices_sql.SESSIONS,
    devices.page_funnel: devices_sql.PAGE_FUNNEL,
    privacy.user_erasure_job: privacy_sql.ERASURE_COUNTS,
    orders.order_lifecycle_job: orders_sql.ORDER_MILESTONES,
    orders.order_info_job: orders_sql.ENRICHED_ORDERS,
    orders.order_detail_job: orders_sql.ENRICHED_LINES,
    orders.first_order_flag: orders_sql.FIRST_ORDER_FLAGS,
    orders.user_status: orders_sql.USER_STATUS,
    orders.order_history_flag: orders_sql.FLAGS_AFTER_HISTORY,
    orders.first_order_repair: orders_sql.MISFLAGGED_FIRST_ORDERS,
    orders.first_order_revenue: orders_sql.FIRST_AND_REPEAT_TOTALS,
    orders.unpaid_orders: orders_sql.UNPAID_ORDERS,
    orders.order_status_log: orders_sql.STATUS_LOG,
    orders.payments_from_orders: orders_sql.PAYMENTS,
    orders.split_order_roots: orders_sql.ORDER_FAMILIES,
    orders.skus_bought_together: orders_sql.FREQUENT_PAIRS,
    orders.activity_views: orders_sql.PROMOTION_LINKS,
    orders.promotion_revenue: orders_sql.PROMOTION_TOTALS,
    orders.stream_payment_timeouts: orders_sql.EXPIRED_ORDERS,
    orders.stream_sliding_window: orders_sql.LINE_THROUGHPUT,
    sales.payment_allocation: sales_sql.ALLOCATED_LINES,
    sales.order_wide_rebuild: sales_sql.REBUILT_WIDE_ROWS,
    sales.order_wide_job: sales_sql.WINDOWED_WIDE_ROWS,
    sales.order_wide_buffered_job: sales_sql.BUFFERED_WIDE_ROWS,
    sales.stream_order_join: sales_sql.PAIRS_IN_WINDOW,
    sales.stream_payment_allocation: sales_sql.STREAM_ALLOCATED_LINES,
    sales.stream_unmatched_orders: sales_sql.UNMATCHED_ROWS,
    sales.order_wide_backfill: sales_sql.REPAIRED_LINES,
    sales.order_amount_audit: sales_sql.AMOUNT_MISMATCHES,
    sales.join_loss_report: sales_sql.JOIN_LOSSES,
    revenue.order_amount_total: revenue_sql.DAILY_REVENUE,
    revenue.order_amount_hourly: revenue_sql.HOURLY_REVENUE,
    revenue.revenue_by_outcome: revenue_sql.REVENUE_BY_OUTCOME,
    revenue.province_sales: revenue_sql.PROVINCE_SALES,
    revenue.category_top_products: revenue_sql.TOP_PRODUCTS,
    revenue.revenue_cube: revenue_sql.REVENUE_CUBE,
    revenue.holiday_revenue: revenue_sql.DAILY_TOTALS_WITH_CALENDAR,
    revenue.realtime_total: revenue_sql.DAILY_KPIS,
    revenue.hourly_compare: revenue_sql.HOURLY_COMPARISON,
    revenue.hourly_dense: revenue_sql.HOURLY_CHART,
    revenue.stream_running_revenue: revenue_sql.RUNNING_REVENUE,
    revenue.canal_to_hourly_revenue: revenue_sql.CANAL_HOURLY_REVENUE,
    revenue.warehouse_live_run: revenue_sql.DAILY_OVERVIEW,
    brands.trademark_topn: brands_sql.TOP_BRANDS,
    brands.trademark_stat_job: brands_sql.BRAND_WINDOWS,
    brands.stream_trademark_leaders: brands_sql.HOURLY_TOP_BRANDS,
    brands.trademark_stat_compaction: brands_sql.BRAND_HOURS,
    brands.maxwell_to_brand_revenue: brands_sql.MAXWELL_BRAND_REVENUE,
    brands.trademark_repurchase: brands_sql.REPURCHASE,
    search.doc_search: search_sql.TOP_AND_BOTTOM_DOCUMENTS,
    search.doc_highlight: search_sql.HIGHLIGHTED_TITLES,
    search.sale_detail_search: search_sql.PAGINATED_LINES,
    search.sale_detail_stats: search_sql.BUYER_FACETS,
}

STREAMING_QUERIES = [
    intake.log_intake_job,
    intake.source_stream,
    dimensions.dim_province,
    dimensions.dim_user,
    dimensions.dim_sku,
    devices.dau_job,
    devices.stream_dau,
    devices.stream_device_sessions,
    orders.order_info_job,
    orders.order_detail_job,
    orders.order_history_flag,
    orders.order_lifecycle_job,
    orders.stream_payment_timeouts,
    orders.stream_sliding_window,
    sales.order_wide_job,
    sales.order_wide_buffered_job,
    sales.stream_order_join,
    sales.stream_payment_allocation,
    sales.stream_unmatched_orders,
    revenue.stream_running_revenue,
    revenue.canal_to_hourly_revenue,
    revenue.warehouse_live_run,
    brands.maxwell_to_brand_revenue,
]
