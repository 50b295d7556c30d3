"""Shared SQL fragments for the DuckDB reference queries that tests compare results against.

The queries favour readability over speed, and read views named after the input tables. Each
block is a tuple of common table expressions (CTEs) that includes its dependencies.
"""

CteBlock = tuple[str, ...]


def build_query(select: str, *blocks: CteBlock) -> str:
    """Prefix ``select`` with a WITH clause containing the deduplicated CTEs of ``blocks``."""
    ctes = dict.fromkeys(cte for block in blocks for cte in block)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def with_utc_timestamps(table: str, *columns: str) -> str:
    """Return a subquery over ``table`` with ``columns`` converted to naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def text(field: str, doc: str = "data") -> str:
    """Return SQL that extracts a JSON string or number as text."""
    json_types = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({doc}, '$.{field}') IN {json_types} THEN {doc} ->> '$.{field}' END"


def json_integer(field: str, doc: str = "data") -> str:
    """Return SQL that extracts a quoted or unquoted JSON integer."""
    return _cast_json_field(doc, field, "-?[0-9]+", "BIGINT")


def json_money(field: str) -> str:
    """Return SQL that extracts a quoted or unquoted JSON amount as a decimal."""
    return _cast_json_field(
        "data", field, r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", "DECIMAL(16, 2)"
    )


def json_timestamp(field: str) -> str:
    """Return SQL that extracts a JSON field as a timestamp."""
    return _cast_json_field(
        "data", field, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"
    )


def json_date(field: str) -> str:
    """Return SQL that extracts a JSON field as a date."""
    return _cast_json_field("data", field, r"\d{4}-\d\d-\d\d", "DATE")


def parse_quantity(value: str) -> str:
    """Return SQL that parses a quantity string, yielding NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({value}, ' *[0-9]{{1,6}} *') THEN ({value})::BIGINT END"


def slot_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start of its 5-second slot."""
    return f"time_bucket(INTERVAL 5 SECOND, {timestamp})"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount, yielding 0 if no rows match."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(26, 2)"


def build_allocation_cte(name: str, source: str, order_by: str) -> str:
    """Build a CTE that allocates order totals to the valid lines of ``source``, sorted by ``order_by``."""
    return f"""{name} AS (
    WITH cents AS (
        SELECT *, (sku_price::DECIMAL(38, 2) * 100)::HUGEINT * sku_num AS w,
            (final_total_amount::DECIMAL(38, 2) * 100)::HUGEINT AS f,
            (original_total_amount::DECIMAL(38, 2) * 100)::HUGEINT AS o,
            row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) AS place
        FROM {source}
        WHERE create_time IS NOT NULL AND sku_price >= 0 AND sku_num IS NOT NULL
            AND final_total_amount >= 0 AND original_total_amount >= 0
    ), shares AS (
        SELECT *, sum(w) OVER (PARTITION BY order_id ORDER BY place) AS running,
            CASE WHEN w = 0 THEN 0 WHEN o > 0 THEN f * w // o + (2 * (f * w % o) >= o)::INT END AS share
        FROM cents
    ), closing AS (
        SELECT *,
            place IS NOT DISTINCT FROM
                min(place) FILTER (running = o) OVER (PARTITION BY order_id) AS closes_order,
            sum(share) FILTER (running <= o) OVER (PARTITION BY order_id ORDER BY place) AS shared
        FROM shares
    )
    SELECT *, (CASE WHEN closes_order THEN f - shared + share WHEN share < 1e16::HUGEINT THEN share END
        ::DECIMAL(30, 0) * 0.01)::DECIMAL(16, 2) AS final_detail_amount
    FROM closing)"""


def build_feed_sales_ctes(feed: str, insert_op: str) -> CteBlock:
    """Build ``feed_sales``: a CDC feed's lines, allocated as by a streaming join with a ten-minute wait."""
    inserts_cte = f"""feed_inserts AS (
    SELECT * FROM changed WHERE topic = '{feed}' AND op = '{insert_op}' AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY arrived_at, seq, pos) = 1)"""
    pairs_cte = f"""feed_pairs AS (
    SELECT *, create_time::DATE AS dt
    FROM (SELECT row_id AS order_detail_id, {json_integer("order_id")} AS order_id,
            {json_integer("sku_id")} AS sku_id, {json_money("order_price")} AS sku_price,
            {parse_quantity(text("sku_num"))} AS sku_num, arrived_at AS line_at
        FROM feed_inserts WHERE table_name = 'order_detail')
    JOIN (SELECT row_id AS order_id, {ORDER_FIELDS}, arrived_at AS header_at
        FROM feed_inserts WHERE table_name = 'order_info') USING (order_id)
    WHERE {WITHIN_JOIN_WAIT})"""
    return (
        *CHANGED_ROWS,
        inserts_cte,
        pairs_cte,
        build_allocation_cte("feed_sales", "feed_pairs", LINE_ARRIVAL_ORDER),
    )


def _cast_json_field(doc: str, field: str, pattern: str, sql_type: str) -> str:
    value = f"({doc} ->> '$.{field}')"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {sql_type}) END"


JSON_DOCUMENT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"
AGE = "trunc((DATE '2024-07-01' - birthday) / 365)::INT"
AGE_GROUP = f"""CASE WHEN {AGE} < 20 THEN '20岁及以下' WHEN {AGE} > 30 THEN '30岁以上'
    WHEN birthday IS NOT NULL THEN '21岁到30岁' END"""
GENDER_NAME = "CASE WHEN gender = 'M' THEN '男' ELSE '女' END"
IN_WINDOW = f"abs(epoch({slot_start_sql('line_at')}) - epoch({slot_start_sql('header_at')})) <= 15"
WITHIN_JOIN_WAIT = "abs(epoch_us(line_at) - epoch_us(header_at)) <= 600000000"
LINE_ARRIVAL_ORDER = "line_at, order_detail_id"
ORDER_COLUMNS = """province_id, order_status, user_id, final_total_amount, benefit_reduce_amount,
    original_total_amount, feight_fee, expire_time, create_time, operate_time"""
ORDER_FIELDS = f"""{json_integer("province_id")} AS province_id, {text("order_status")} AS order_status,
    {json_integer("user_id")} AS user_id, {json_money("final_total_amount")} AS final_total_amount,
    {json_money("benefit_reduce_amount")} AS benefit_reduce_amount,
    {json_money("original_total_amount")} AS original_total_amount, {json_money("feight_fee")} AS feight_fee,
    {json_timestamp("expire_time")} AS expire_time, {json_timestamp("create_time")} AS create_time,
    {json_timestamp("operate_time")} AS operate_time"""

LOGS = (
    f"log_documents AS (SELECT *, {JSON_DOCUMENT} AS doc FROM {with_utc_timestamps('app_log', 'received_at')})",
    f"""logs AS (
    SELECT *, coalesce(json_type(doc, '$.start') = 'OBJECT', false) AS is_start,
        nullif({text("common.mid", "doc")}, '') AS mid, {text("common.uid", "doc")} AS uid,
        {text("common.ar", "doc")} AS ar, {text("common.ch", "doc")} AS ch,
        {text("common.vc", "doc")} AS vc, {json_integer("ts", "doc")} AS ts,
        epoch_ms(CASE WHEN ts >= 0 AND ts < 4102444800000 THEN ts END) AS event_time,
        event_time::DATE AS dt, strftime(event_time, '%H') AS hr
    FROM log_documents)""",
    "usable_logs AS (SELECT * FROM logs WHERE mid IS NOT NULL AND event_time IS NOT NULL)",
    "launches AS (SELECT * FROM usable_logs WHERE is_start)",
    """visits AS (
    SELECT *, min(dt) OVER (PARTITION BY mid) AS cohort_day FROM launches
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_id) = 1)""",
)

MESSAGES = (
    f"messages AS (SELECT DISTINCT * FROM {with_utc_timestamps('db_changes', 'arrived_at')})",
)
CHANGED_ROWS = (
    *MESSAGES,
    f"""envelopes AS (
    SELECT *, {text("table", "doc")} AS table_name, {text("type", "doc")} AS op,
        doc -> '$.data' AS data
    FROM (SELECT *, {JSON_DOCUMENT} AS doc FROM messages))""",
    f"""changed AS (
    SELECT *, CASE WHEN table_name = 'base_trademark' THEN {json_integer("tm_id")}
        ELSE {json_integer("id")} END AS row_id
    FROM (
        SELECT topic, seq, 0 AS pos, arrived_at, table_name, op, data FROM envelopes
        WHERE topic = 'maxwell' AND len(json_keys(data)) > 0
        UNION ALL
        SELECT topic, seq, generate_subscripts(data -> '$[*]', 1)::INT - 1, arrived_at, table_name, op,
            unnest(data -> '$[*]')
        FROM envelopes WHERE topic = 'canal' AND json_type(data) = 'ARRAY')
    WHERE json_type(data) = 'OBJECT' AND table_name <> '')""",
    "maxwell AS (SELECT * FROM changed WHERE topic = 'maxwell')",
    "canal_inserts AS (SELECT * FROM changed WHERE topic = 'canal' AND op = 'INSERT')",
)

ORDERS = (
    f"""headers AS (
    SELECT * FROM {with_utc_timestamps("order_info", "create_time", "operate_time", "expire_time", "arrived_at")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at) = 1)""",
)
LINES = (
    f"""lines AS (
    SELECT * REPLACE ({parse_quantity("sku_num")} AS sku_num)
    FROM {with_utc_timestamps("order_detail", "create_time", "arrived_at")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at) = 1)""",
)
PAIRS = (
    *ORDERS,
    *LINES,
    """pairs AS (
    SELECT l.id AS order_detail_id, order_id, sku_id, order_price AS sku_price, sku_num, sku_name,
        l.arrived_at AS line_at, h.arrived_at AS header_at, h.* EXCLUDE (id, arrived_at),
        h.create_time::DATE AS dt
    FROM lines l JOIN headers h ON h.id = l.order_id)""",
)
SALES = (*PAIRS, build_allocation_cte("sales", "pairs", "order_detail_id"))

PROVINCES = (
    """provinces AS (
    SELECT id AS province_id, name AS province_name, area_code AS province_area_code,
        iso_code AS province_iso_code
    FROM base_province WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY name DESC NULLS LAST, area_code DESC NULLS LAST, iso_code DESC NULLS LAST) = 1)""",
)
USERS = (
    f"""users AS (
    SELECT id AS user_id, user_level, {AGE} AS user_age, {AGE_GROUP} AS user_age_group,
        {GENDER_NAME} AS user_gender
    FROM user_info)""",
)
PRODUCTS = (
    """brands AS (
    SELECT tm_id, max(tm_name) AS tm_name FROM base_trademark WHERE tm_id IS NOT NULL GROUP BY ALL)""",
    """products AS (
    SELECT k.id AS sku_id, k.spu_id, k.tm_id, k.category3_id, spu_name, tm_name,
        c.name AS category3_name
    FROM sku_info k LEFT JOIN spu_info p ON p.id = k.spu_id
    LEFT JOIN brands b ON b.tm_id = k.tm_id LEFT JOIN base_category3 c ON c.id = k.category3_id)""",
)

ARRIVAL_ORDER = f"{slot_start_sql('arrived_at')}, create_time, id"
FIRST_ORDERS = (
    *ORDERS,
    f"""flags AS (
    SELECT id AS order_id,
        (user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id
            ORDER BY create_time, id) = 1)::INT::VARCHAR AS true_flag,
        (user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id
            ORDER BY {ARRIVAL_ORDER}) = 1)::INT::VARCHAR AS live_flag
    FROM headers WHERE create_time IS NOT NULL)""",
)

HOLIDAY_OF_DT = """coalesce((
    SELECT min(h.holiday_id) FROM holiday_year h
    WHERE year_id = year(dt) AND strftime(dt, '%Y%m%d')::INT BETWEEN start_date_id AND end_date_id
    ), 0)"""
