"""DuckDB reference SQL for the device queries."""

from tillhouse.plans.shared_sql import LOGS, ORDERS, build_query, total

_INDEX_COLUMNS = "dt, mid, uid, ar, ch, vc, hr, '00' AS mi, ts"
_ON_TIME = "received_at <= event_time + INTERVAL 24 HOUR"

FIRST_LAUNCHES_BY_ARRIVAL = build_query(
    f"""
    SELECT {_INDEX_COLUMNS} FROM launches
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY received_at, log_id) = 1""",
    LOGS,
)

EARLIEST_LAUNCHES = build_query(f"SELECT {_INDEX_COLUMNS} FROM visits", LOGS)

DAILY_DEVICES = build_query(
    """
    SELECT '+00:00' AS utc_offset, dt, count(DISTINCT mid) AS dau FROM launches GROUP BY ALL
    UNION ALL
    SELECT '+08:00', (event_time + INTERVAL 8 HOUR)::DATE, count(DISTINCT mid)
    FROM launches GROUP BY ALL""",
    LOGS,
)

HOURLY_DEVICES = build_query(
    "SELECT dt, hr, count(*) AS dau FROM visits GROUP BY ALL", LOGS
)

NEW_DEVICES = build_query(
    """
    SELECT dt, new_mid, sum(new_mid) OVER (ORDER BY dt)::BIGINT AS total_mid
    FROM (SELECT dt, count(*) FILTER (dt = cohort_day) AS new_mid FROM visits GROUP BY dt)""",
    LOGS,
)

DEVICES_BY_FACET = build_query(
    """
    SELECT dt, facet, name, count(*) AS dau, count(*) FILTER (dt = cohort_day) AS new_mid
    FROM (SELECT *, unnest(['ar', 'ch', 'vc']) AS facet, unnest([ar, ch, vc]) AS name FROM visits)
    GROUP BY dt, facet, name""",
    LOGS,
)

RETENTION = build_query(
    """
    SELECT cohort_day, (dt - cohort_day)::INT AS day_offset, cohort_size, count(*) AS retained,
        count(*) / cohort_size AS rate
    FROM visits
    JOIN (SELECT cohort_day, count(DISTINCT mid) AS cohort_size FROM visits GROUP BY ALL)
        USING (cohort_day)
    GROUP BY cohort_day, dt, cohort_size""",
    LOGS,
)

CONVERSION = build_query(
    f"""
    SELECT dt, ch, count(DISTINCT v.user_id) AS active_users, count(DISTINCT h.user_id) AS buyers,
        {total("final_total_amount", "final_total_amount >= 0")} AS amount,
        buyers / active_users AS rate
    FROM (
        SELECT dt, ch, TRY_CAST(uid AS BIGINT) AS user_id FROM launches
        WHERE regexp_full_match(uid, '[0-9]{{1,18}}')
        QUALIFY row_number() OVER (PARTITION BY dt, user_id ORDER BY ts, log_id) = 1) v
    LEFT JOIN headers h ON h.user_id = v.user_id AND h.create_time::DATE = v.dt
    GROUP BY dt, ch""",
    LOGS,
    ORDERS,
)

EXACT_ROLLING_DEVICES = build_query(
    """
    SELECT d.dt, count(DISTINCT mid) FILTER (v.dt = d.dt) AS devices_1d,
        count(DISTINCT mid) FILTER (v.dt > d.dt - 7) AS devices_7d, count(DISTINCT mid) AS devices_30d
    FROM (SELECT DISTINCT dt FROM visits) d JOIN visits v ON v.dt > d.dt - 30 AND v.dt <= d.dt
    GROUP BY d.dt""",
    LOGS,
)

DEVICE_USER_LINKS = build_query(
    "SELECT DISTINCT mid, nullif(uid, '') AS uid FROM logs WHERE mid IS NOT NULL", LOGS
)

HOURLY_DEVICES_ON_TIME = build_query(
    f"""
    SELECT dt, hr, count(*) AS dau
    FROM (SELECT dt, mid, min(hr) AS hr FROM launches WHERE {_ON_TIME} GROUP BY ALL)
    GROUP BY ALL""",
    LOGS,
)

SESSIONS = build_query(
    """
    SELECT mid, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS log_count
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY mid ORDER BY event_time) AS visit FROM gaps)
    GROUP BY mid, visit""",
    LOGS,
    (
        f"""gaps AS (
        SELECT *, coalesce(event_time - INTERVAL 30 MINUTE
            > lag(event_time) OVER (PARTITION BY mid ORDER BY event_time), true) AS starts
        FROM (SELECT DISTINCT mid, event_time FROM usable_logs WHERE {_ON_TIME}))""",
    ),
)

PAGE_FUNNEL = build_query(
    """
    SELECT began::DATE AS dt, step_no, page_id, count(saw) AS visits, count(DISTINCT mid) FILTER (saw) AS devices,
        count(got_at) AS funnel_visits, count(DISTINCT mid) FILTER (got_at IS NOT NULL) AS funnel_devices
    FROM (SELECT DISTINCT mid, began, steps.* FROM in_visits, steps)
    LEFT JOIN (SELECT DISTINCT mid, began, step_no, true AS saw FROM page_views) USING (mid, began, step_no)
    LEFT JOIN reached USING (mid, began, step_no)
    GROUP BY ALL""",
    LOGS,
    (
        """steps AS (
        SELECT unnest([1, 2, 3, 4, 5]) AS step_no,
            unnest(['home', 'search', 'product', 'cart', 'checkout']) AS page_id)""",
        """in_visits AS (
        SELECT *, max(event_time) FILTER (pause IS NULL OR pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS began
        FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM usable_logs))""",
        """page_views AS (
        SELECT mid, began, step_no, ts FROM in_visits JOIN steps ON page_id = (doc ->> '$.page.page_id')
        WHERE NOT is_start)""",
        """reached AS (
        SELECT mid, began, step_no, min(ts) AS got_at FROM page_views WHERE step_no = 1 GROUP BY ALL
        UNION ALL
        SELECT mid, began, v.step_no, min(ts) FROM reached r JOIN page_views v USING (mid, began)
        WHERE v.step_no = r.step_no + 1 AND ts > got_at GROUP BY ALL)""",
    ),
)
