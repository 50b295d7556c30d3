"""DuckDB reference SQL for the dimension queries."""

from tillhouse.plans.shared_sql import (
    AGE_GROUP,
    CHANGED_ROWS,
    GENDER_NAME,
    HOLIDAY_OF_DT,
    LINES,
    ORDERS,
    PRODUCTS,
    PROVINCES,
    CteBlock,
    json_date,
    with_utc_timestamps,
    json_integer,
    json_money,
    build_query,
    text,
    json_timestamp,
)


def _build_upsert_ctes(table: str, snapshot_sql: str, field_exprs: str) -> CteBlock:
    """Build the CTEs for ``new_<table>``, which upserts the latest change per id into the exported snapshot."""
    return (
        *CHANGED_ROWS,
        f"""new_{table} AS (
        SELECT * EXCLUDE (seq)
        FROM (SELECT *, NULL::BIGINT AS seq FROM ({snapshot_sql})
            UNION ALL
            SELECT row_id, {field_exprs}, seq FROM maxwell
            WHERE table_name = '{table}' AND row_id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1)""",
    )


def _build_versions_query(table: str, columns: str, field_exprs: str) -> str:
    states_cte = f"""states AS (
    SELECT *, CASE WHEN present THEN json_array({columns}) END AS state
    FROM (
        SELECT id, {columns}, NULL::BIGINT AS seq, NULL::TIMESTAMP AS arrived_at, true AS present
        FROM {table}
        UNION ALL
        SELECT row_id, {field_exprs}, seq, arrived_at, op IS DISTINCT FROM 'delete'
        FROM maxwell WHERE table_name = '{table}' AND row_id IS NOT NULL))"""
    state_changes_cte = """turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST))"""
    select_sql = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST)::INT AS version,
        {columns}, seq AS from_seq, to_seq, arrived_at AS valid_from, valid_to
    FROM (
        SELECT *, lead(seq) OVER by_seq AS to_seq, lead(arrived_at) OVER by_seq AS valid_to
        FROM turns WINDOW by_seq AS (PARTITION BY id ORDER BY seq NULLS FIRST))
    WHERE present"""
    return build_query(select_sql, CHANGED_ROWS, (states_cte, state_changes_cte))


def _build_lookup_misses_query(
    lookup_name: str, table: str, join_key: str, dimension_keys_sql: str
) -> str:
    is_missing = f"{join_key} NOT IN (SELECT id FROM ({dimension_keys_sql}) AS known(id) WHERE id IS NOT NULL)"
    return f"""
    SELECT '{lookup_name}' AS lookup, count(*) AS row_count, count(*) - count({join_key}) AS null_count,
        count({join_key}) FILTER (missing) AS miss_count,
        count(DISTINCT {join_key}) FILTER (missing) AS missing_keys
    FROM (SELECT {join_key}, {is_missing} AS missing FROM {table})"""


_USER_FIELDS = f"{text('user_level')}, {json_date('birthday')}, {text('gender')}"

UPDATED_BRANDS = (
    *PRODUCTS,
    *_build_upsert_ctes(
        "base_trademark", "SELECT tm_id AS id, tm_name FROM brands", text("tm_name")
    ),
)
_CATEGORIES = _build_upsert_ctes(
    "base_category3",
    "SELECT id, name, category2_id FROM base_category3",
    f"{text('name')}, {json_integer('category2_id')}",
)
_SPUS = _build_upsert_ctes(
    "spu_info", "SELECT id, spu_name FROM spu_info", text("spu_name")
)

CURRENT_PROVINCES = build_query(
    "SELECT * FROM new_base_province",
    PROVINCES,
    _build_upsert_ctes(
        "base_province",
        "SELECT * FROM provinces AS p(id, name, area_code, iso_code)",
        f"{text('name')}, {text('area_code')}, {text('iso_code')}",
    ),
)

CURRENT_USERS = build_query(
    f"SELECT *, {AGE_GROUP} AS age_group, {GENDER_NAME} AS gender_name FROM new_user_info",
    _build_upsert_ctes(
        "user_info",
        "SELECT id, user_level, birthday, gender FROM user_info",
        _USER_FIELDS,
    ),
)

CURRENT_BRANDS = build_query("SELECT * FROM new_base_trademark", UPDATED_BRANDS)

CURRENT_CATEGORIES = build_query("SELECT * FROM new_base_category3", _CATEGORIES)

CURRENT_SPUS = build_query("SELECT * FROM new_spu_info", _SPUS)

CURRENT_SKUS = build_query(
    """
    SELECT k.*, c.name AS category3_name, spu_name, tm_name
    FROM new_sku_info k LEFT JOIN new_base_category3 c ON c.id = k.category3_id
    LEFT JOIN new_spu_info p ON p.id = k.spu_id LEFT JOIN new_base_trademark b ON b.id = k.tm_id""",
    UPDATED_BRANDS,
    _CATEGORIES,
    _SPUS,
    _build_upsert_ctes(
        "sku_info",
        f"""SELECT id, spu_id, price, sku_name, tm_id, category3_id, create_time
        FROM {with_utc_timestamps("sku_info", "create_time")}""",
        f"""{json_integer("spu_id")}, {json_money("price")}, {text("sku_name")}, {json_integer("tm_id")},
        {json_integer("category3_id")}, {json_timestamp("create_time")}""",
    ),
)

_CALENDAR_COLUMNS = f"""
    SELECT strftime(dt, '%Y%m%d')::INT AS date_id, week(dt)::INT AS week_id,
        dayofweek(dt)::INT + 1 AS week_day, day(dt)::INT AS day, month(dt)::INT AS month,
        quarter(dt)::INT AS quarter, year(dt)::INT AS year,
        (dayname(dt) IN ('Friday', 'Saturday'))::INT AS is_workday, {HOLIDAY_OF_DT} AS holiday_id"""

CALENDAR = f"""{_CALENDAR_COLUMNS}
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(dt)"""

CALENDAR_IN_USE = build_query(
    f"""{_CALENDAR_COLUMNS}
    FROM generate_series(DATE '1970-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS days(dt)
    WHERE year(dt) IN (SELECT year(create_time) FROM headers UNION SELECT year_id FROM holiday_year)""",
    ORDERS,
)

DERIVED_PRODUCTS = """
    SELECT spu_id, regexp_extract(max(sku_name), '(?s)^.{8}[^ ]* ') AS spu_name,
        '共' || count(*) || '个sku' AS description, max(category3_id) AS category3_id,
        max(tm_id) AS tm_id
    FROM sku_info GROUP BY spu_id"""

USER_VERSIONS = _build_versions_query(
    "user_info", "user_level, birthday, gender", _USER_FIELDS
)

SKU_VERSIONS = _build_versions_query(
    "sku_info",
    "price, tm_id, category3_id",
    f"{json_money('price')}, {json_integer('tm_id')}, {json_integer('category3_id')}",
)

LINES_WITH_SKU_VERSION = build_query(
    """
    SELECT l.order_detail_id, l.sku_id, order_price, v.seq AS sku_seq,
        if(v.seq IS NULL, k.price, v.price) AS list_price,
        if(v.seq IS NULL, k.tm_id, v.tm_id) AS tm_id,
        if(v.seq IS NULL, k.category3_id, v.category3_id) AS category3_id
    FROM new_lines l ASOF LEFT JOIN versions v ON v.sku_id = l.sku_id AND v.seq < l.seq
    LEFT JOIN sku_info k ON k.id = l.sku_id""",
    CHANGED_ROWS,
    (
        f"""new_lines AS (
        SELECT row_id AS order_detail_id, seq, {json_integer("sku_id")} AS sku_id,
            {json_money("order_price")} AS order_price
        FROM maxwell WHERE table_name = 'order_detail' AND op = 'insert' AND row_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1)""",
        f"""versions AS (
        SELECT row_id AS sku_id, seq, {json_money("price")} AS price, {json_integer("tm_id")} AS tm_id,
            {json_integer("category3_id")} AS category3_id
        FROM maxwell WHERE table_name = 'sku_info')""",
    ),
)

LOOKUP_MISSES = build_query(
    " UNION ALL ".join(
        (
            _build_lookup_misses_query(
                "order_province",
                "headers",
                "province_id",
                "SELECT id FROM base_province",
            ),
            _build_lookup_misses_query(
                "order_user", "headers", "user_id", "SELECT id FROM user_info"
            ),
            _build_lookup_misses_query(
                "detail_sku", "lines", "sku_id", "SELECT id FROM sku_info"
            ),
            _build_lookup_misses_query(
                "sku_trademark", "sku_info", "tm_id", "SELECT tm_id FROM base_trademark"
            ),
            _build_lookup_misses_query(
                "sku_category",
                "sku_info",
                "category3_id",
                "SELECT id FROM base_category3",
            ),
            _build_lookup_misses_query(
                "sku_spu", "sku_info", "spu_id", "SELECT id FROM spu_info"
            ),
        )
    ),
    ORDERS,
    LINES,
)
