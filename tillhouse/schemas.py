"""Explicit schemas for the shop's inputs and the warehouse tables. No schema is inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(26, 2)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


# Input tables. Column names match the source database, including the misspelled ``feight_fee``.

APP_LOG = build_schema(log_id=LONG, received_at=TIMESTAMP, body=STRING)
DB_CHANGES = build_schema(
    seq=LONG, topic=STRING, partition_no=INT, arrived_at=TIMESTAMP, body=STRING
)
ORDER = build_schema(
    id=LONG,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    final_total_amount=MONEY,
    benefit_reduce_amount=MONEY,
    original_total_amount=MONEY,
    feight_fee=MONEY,
    expire_time=TIMESTAMP,
    create_time=TIMESTAMP,
    operate_time=TIMESTAMP,
)
ORDER_TOTALS = select_fields(
    ORDER, "id", "final_total_amount", "original_total_amount", "create_time"
)
ORDER_INFO = build_schema(
    ORDER,
    out_trade_no=STRING,
    order_comment=STRING,
    parent_order_id=LONG,
    arrived_at=TIMESTAMP,
)
LINE = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=MONEY,
    sku_num=STRING,
    sku_name=STRING,
    create_time=TIMESTAMP,
)
PRICED_LINE = drop_fields(LINE, "sku_name", "create_time")
ORDER_DETAIL = build_schema(LINE, source_type=STRING, arrived_at=TIMESTAMP)
# Names and contact details are omitted to keep this PII out of the dimension tables.
USER_INFO = build_schema(id=LONG, user_level=STRING, birthday=DATE, gender=STRING)
SKU_INFO = build_schema(
    id=LONG,
    spu_id=LONG,
    price=MONEY,
    sku_name=STRING,
    tm_id=LONG,
    category3_id=LONG,
    create_time=TIMESTAMP,
)
SPU_INFO = build_schema(id=LONG, spu_name=STRING)
BASE_PROVINCE = build_schema(id=LONG, name=STRING, area_code=STRING, iso_code=STRING)
BASE_TRADEMARK = build_schema(tm_id=LONG, tm_name=STRING)
BASE_CATEGORY3 = build_schema(id=LONG, name=STRING, category2_id=LONG)
HOLIDAY_YEAR = build_schema(
    year_id=INT, holiday_id=LONG, start_date_id=INT, end_date_id=INT
)
SEARCH_DOCS = build_schema(
    id=LONG,
    put_seq=LONG,
    name=STRING,
    score=DoubleType(),
    actor_list=ArrayType(build_schema(id=LONG, name=STRING)),
)

INPUT_TABLES = {
    "app_log": APP_LOG,
    "db_changes": DB_CHANGES,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "spu_info": SPU_INFO,
    "base_province": BASE_PROVINCE,
    "base_trademark": BASE_TRADEMARK,
    "base_category3": BASE_CATEGORY3,
    "holiday_year": HOLIDAY_YEAR,
    "search_docs": SEARCH_DOCS,
}

# Tables ingested only through CDC messages.

ACTIVITY_INFO = build_schema(
    id=LONG,
    activity_name=STRING,
    activity_type=STRING,
    activity_desc=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    create_time=TIMESTAMP,
)
ACTIVITY_ORDER = build_schema(
    id=LONG, activity_id=LONG, order_id=LONG, create_time=TIMESTAMP
)

# Inter-job messages, archived changes, consumer watermarks and rejected rows.

MESSAGE = build_schema(
    topic=STRING,
    key=STRING,
    body=STRING,
    arrived_at=TIMESTAMP,
    seq=LONG,
    pos=INT,
    op=STRING,
)
ARCHIVED_CHANGE = build_schema(DB_CHANGES, dt=DATE)
CONSUMER_WATERMARK = build_schema(log=STRING, consumer=STRING, read_before=TIMESTAMP)
REJECTED_ROW = build_schema(
    source_id=LONG, arrived_at=TIMESTAMP, body=STRING, reason=STRING
)

# Orders.

ORDER_CHANGE = build_schema(build_schema(seq=LONG, op=STRING), ORDER)
ORDER_STATE = select_fields(ORDER, "id", "create_time", "order_status", "operate_time")
ORDER_LIFECYCLE = build_schema(
    order_id=LONG,
    create_time=TIMESTAMP,
    order_status=STRING,
    deleted=BOOLEAN,
    paid_time=TIMESTAMP,
    cancelled_time=TIMESTAMP,
    done_time=TIMESTAMP,
    refunding_time=TIMESTAMP,
    refunded_time=TIMESTAMP,
)
USER_STATUS = build_schema(user_id=LONG, if_consumed=STRING)
FLAGGED_ORDER = build_schema(
    id=LONG,
    user_id=LONG,
    create_time=TIMESTAMP,
    in_history=BOOLEAN,
    if_first_order=STRING,
)
FIRST_ORDER_FLAG = drop_fields(FLAGGED_ORDER, "in_history")
ENRICHED_ORDER = build_schema(
    ORDER,
    create_date=DATE,
    create_hour=STRING,
    if_first_order=STRING,
    province_name=STRING,
    province_area_code=STRING,
    province_iso_code=STRING,
    user_age_group=STRING,
    user_gender=STRING,
)
PRODUCT = build_schema(
    spu_id=LONG,
    tm_id=LONG,
    category3_id=LONG,
    spu_name=STRING,
    tm_name=STRING,
    category3_name=STRING,
)
ENRICHED_LINE = build_schema(
    select_fields(LINE, "id", "order_id", "sku_id", "order_price"),
    build_schema(sku_num=LONG, sku_name=STRING, create_time=TIMESTAMP),
    PRODUCT,
)
BRANDED_LINE = select_fields(
    ENRICHED_LINE, "id", "order_id", "sku_id", "order_price", "sku_num", "tm_id"
)
ORDER_WIDE = build_schema(
    build_schema(
        order_detail_id=LONG,
        order_id=LONG,
        order_status=STRING,
        create_time=TIMESTAMP,
        user_id=LONG,
        sku_id=LONG,
        sku_price=MONEY,
        sku_num=LONG,
        sku_name=STRING,
        benefit_reduce_amount=MONEY,
        feight_fee=MONEY,
        original_total_amount=MONEY,
        final_total_amount=MONEY,
        final_detail_amount=MONEY,
        if_first_order=STRING,
        province_name=STRING,
        province_area_code=STRING,
        user_age_group=STRING,
        user_gender=STRING,
        dt=DATE,
    ),
    PRODUCT,
)
JOINED_LINE = drop_fields(ORDER_WIDE, "final_detail_amount")
ALLOCATED_LINE = build_schema(
    select_fields(
        ORDER_WIDE,
        "order_detail_id",
        "order_id",
        "sku_id",
        "sku_price",
        "sku_num",
        "dt",
    ),
    final_detail_amount=MONEY,
    closes_order=BOOLEAN,
    create_time=TIMESTAMP,
)
UNMATCHED_ROW = build_schema(side=STRING, id=LONG, order_id=LONG, arrived_at=TIMESTAMP)
ORDER_STATUS_LOG = build_schema(
    order_id=LONG, kind=STRING, order_status=STRING, operate_time=TIMESTAMP, dt=DATE
)
PAYMENT = build_schema(
    order_id=LONG,
    user_id=LONG,
    out_trade_no=STRING,
    total_amount=MONEY,
    payment_time=TIMESTAMP,
    dt=DATE,
)
PAYMENT_ALERT = build_schema(
    order_id=LONG, user_id=LONG, final_total_amount=MONEY, expire_time=TIMESTAMP
)
LINE_THROUGHPUT = build_schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, line_count=LONG, order_count=LONG
)

# Revenue.

BRAND_SALE = select_fields(
    ORDER_WIDE,
    "order_detail_id",
    "create_time",
    "tm_id",
    "tm_name",
    "final_detail_amount",
)
BRAND_AMOUNT = build_schema(
    trademark_id=LONG, trademark_name=STRING, amount=MONEY_TOTAL
)
BRAND_STAT = build_schema(
    build_schema(stat_time=TIMESTAMP),
    BRAND_AMOUNT,
    line_count=LONG,
    window_count=LONG,
    dt=DATE,
)
BRAND_HOUR = build_schema(build_schema(hour_start=TIMESTAMP), BRAND_AMOUNT)
BRAND_RANKING = build_schema(
    build_schema(hour_start=TIMESTAMP, rank_no=INT), BRAND_AMOUNT, version=LONG
)
RUNNING_REVENUE = build_schema(
    dt=DATE, slot_start=TIMESTAMP, orders_so_far=LONG, amount_so_far=MONEY_TOTAL
)
SKU_TRAFFIC = build_schema(
    arrival_day=DATE,
    day_rows=LONG,
    counters=ArrayType(build_schema(sku_id=LONG, sku_rows=LONG)),
)

# Devices.

ARCHIVED_LOG = build_schema(APP_LOG, archive_day=DATE)
DEVICE_DAY = build_schema(
    dt=DATE,
    mid=STRING,
    uid=STRING,
    ar=STRING,
    ch=STRING,
    vc=STRING,
    hr=STRING,
    mi=STRING,
    ts=LONG,
)
HOURLY_DEVICES = build_schema(dt=DATE, hr=STRING, dau=LONG)
DEVICE_SESSION = build_schema(
    mid=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, log_count=LONG
)
DEVICE_SKETCH = build_schema(dt=DATE, sketch=BinaryType())
LATE_LOGS = build_schema(received_day=DATE, log_count=LONG)

# Derived dimensions (not copied directly from source tables).

CALENDAR = build_schema(
    date_id=INT,
    week_id=INT,
    week_day=INT,
    day=INT,
    month=INT,
    quarter=INT,
    year=INT,
    is_workday=INT,
    holiday_id=LONG,
)
DERIVED_PRODUCT = build_schema(
    spu_id=LONG, spu_name=STRING, description=STRING, category3_id=LONG, tm_id=LONG
)
_VERSION_KEY = build_schema(id=LONG, version=INT)
_VALIDITY_RANGE = build_schema(
    from_seq=LONG, to_seq=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)
USER_VERSION = build_schema(
    _VERSION_KEY,
    select_fields(USER_INFO, "user_level", "birthday", "gender"),
    _VALIDITY_RANGE,
)
SKU_VERSION = build_schema(
    _VERSION_KEY,
    select_fields(SKU_INFO, "price", "tm_id", "category3_id"),
    _VALIDITY_RANGE,
)
