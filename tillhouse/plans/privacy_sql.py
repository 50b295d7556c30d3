"""DuckDB reference SQL for the user erasure query."""

from tillhouse.plans.dimensions_sql import CURRENT_USERS
from tillhouse.plans.shared_sql import CHANGED_ROWS, LOGS, SALES, build_query, total

_USER_ID_FROM_UID = (
    "CASE WHEN regexp_full_match(uid, '[0-9]{1,18}') THEN uid::BIGINT END"
)

ERASURE_COUNTS = build_query(
    f"""
    SELECT table_name, dt, count(gone) AS erased_count,
        count(*) FILTER (gone IS NULL OR table_name IN ('dau_index', 'order_wide')) AS row_count,
        count(DISTINCT named) FILTER (gone IS NULL) AS user_count,
        CASE WHEN table_name = 'order_wide' THEN {total("paid")} END AS amount
    FROM (
        SELECT 'order_wide' AS table_name, dt, user_id AS named, final_detail_amount AS paid FROM sales
        UNION ALL SELECT 'dau_index', dt, {_USER_ID_FROM_UID}, NULL FROM visits
        UNION ALL SELECT 'log_archive', received_at::DATE, {_USER_ID_FROM_UID}, NULL FROM logs
        UNION ALL SELECT 'dim_user', NULL, id, NULL FROM ({CURRENT_USERS}))
    LEFT JOIN (
        SELECT row_id AS gone FROM maxwell WHERE table_name = 'user_info'
        GROUP BY row_id HAVING arg_max_null(op, seq) = 'delete') ON gone = named
    GROUP BY table_name, dt""",
    SALES,
    LOGS,
    CHANGED_ROWS,
)
