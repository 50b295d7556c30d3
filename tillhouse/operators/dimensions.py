"""The shop's six dimension tables, and the lookups that enrich orders with them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.people import UserLabels
from tillhouse.functions.times import day_of
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join, filter_referenced_rows
from tillhouse.operators.keyed import first_per_key
from tillhouse.sources.inputs import ShopInputs

_MIN_PRODUCT_NAME_LENGTH = 9


@dataclass(frozen=True)
class Dimension:
    """A dimension table holding the current row for each key of the ``source`` table.

    ``has_key`` is false if the source database does not enforce that key.
    """

    name: str
    source: str
    has_key: bool = True

    @property
    def source_schema(self) -> StructType:
        """The schema read from the source table. The first field is the key."""
        return schemas.INPUT_TABLES[self.source]

    @property
    def schema(self) -> StructType:
        """The dimension's schema. The key column is always named ``id``."""
        return schemas.build_schema(
            schemas.build_schema(id=schemas.LONG), self.source_schema[1:]
        )

    def with_id(self, df: DataFrame) -> DataFrame:
        """Rename the source table's key column to ``id``."""
        return df.withColumnRenamed(self.source_schema.names[0], "id")

    def exported(self, inputs: ShopInputs) -> DataFrame:
        """Load the dimension from the database export. For duplicate ids, keep the row that sorts highest."""
        df = self.with_id(inputs.table(self.source))
        if self.has_key:
            return df
        sort_order = [F.desc_nulls_last(name) for name in df.columns[1:]]
        return first_per_key(df.where(F.col("id").isNotNull()), ["id"], sort_order)


PROVINCE = Dimension("dim_province", "base_province", has_key=False)
USER = Dimension("dim_user", "user_info")
TRADEMARK = Dimension("dim_trademark", "base_trademark", has_key=False)
CATEGORY = Dimension("dim_category3", "base_category3")
SPU = Dimension("dim_spu", "spu_info")
SKU = Dimension("dim_sku", "sku_info")
ALL_DIMENSIONS = (PROVINCE, USER, TRADEMARK, CATEGORY, SPU, SKU)


@dataclass(frozen=True)
class Dimensions:
    """Dimension lookups that reload their tables through ``read`` on every call.

    A lookup never adds or drops a row; a null or unmatched key gives null attributes. The user and
    SKU tables grow over time, so whether a dimension is broadcast depends on its measured size.
    """

    read: Callable[[Dimension], DataFrame]

    @classmethod
    def exported(cls, inputs: ShopInputs) -> "Dimensions":
        """Create lookups backed by the database export."""
        return cls(lambda dimension: dimension.exported(inputs))

    def narrowed_to(self, facts: DataFrame) -> "Dimensions":
        """Return lookups that read only the users, SKUs and products referenced by ``facts``."""

        @cache
        def read(dimension: Dimension) -> DataFrame:
            table = self.read(dimension)
            if dimension == SPU:
                return filter_referenced_rows(table, "id", read(SKU), "spu_id")
            foreign_key = {USER: "user_id", SKU: "sku_id"}.get(dimension)
            return (
                filter_referenced_rows(table, "id", facts, foreign_key)
                if foreign_key
                else table
            )

        return Dimensions(read)

    def users(self, labels: UserLabels) -> DataFrame:
        """Return users with age group and gender label. Ages change daily, so they are not stored."""
        label_columns = {
            "age_group": labels.age_group(),
            "gender_name": labels.gender_name(),
        }
        return self.read(USER).withColumns(label_columns)

    def skus(self) -> DataFrame:
        """Return SKUs with their current category, product and brand names."""
        skus = self.read(SKU)
        enriched_skus = self.with_brand_name(
            self.with_spu_name(self.with_category_name(skus))
        )
        return enriched_skus.select(
            *skus.columns, "category3_name", "spu_name", "tm_name"
        )

    def with_province(self, orders: DataFrame) -> DataFrame:
        """Add the province name and codes for ``province_id``."""
        provinces = self.read(PROVINCE)
        province_lookup = provinces.toDF(
            *(f"province_{name}" for name in provinces.columns)
        )
        return lookup_join(orders, province_lookup, "province_id")

    def with_user(
        self, orders: DataFrame, labels: UserLabels, as_of_date: Column | None = None
    ) -> DataFrame:
        """Add ``user_age_group`` and ``user_gender`` for ``user_id``. ``as_of_date`` defaults to the order date."""
        users = self.read(USER).select(
            F.col("id").alias("user_id"),
            "birthday",
            labels.gender_name().alias("user_gender"),
        )
        age_group = labels.age_group(
            day=day_of("create_time") if as_of_date is None else as_of_date
        )
        return (
            lookup_join(orders, users, "user_id")
            .withColumn("user_age_group", age_group)
            .drop("birthday")
        )

    def with_product(
        self, lines: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add product, brand and category ids and names for ``sku_id``. SKUs in ``hot_keys`` are salted."""
        return lookup_join(
            lines,
            self.skus().selectExpr("id AS sku_id", *schemas.PRODUCT.names),
            "sku_id",
            hot=hot_keys,
        )

    def with_sku_columns(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Add ``columns`` from the SKU dimension, for reports that do not need name lookups yet."""
        return lookup_join(
            lines, self.read(SKU).selectExpr("id AS sku_id", *columns), "sku_id"
        )

    def with_brand(self, lines: DataFrame) -> DataFrame:
        """Add ``tm_id`` and ``tm_name`` for ``sku_id``."""
        return self.with_brand_name(self.with_sku_columns(lines, "tm_id"))

    def with_brand_name(
        self, df: DataFrame, join_key: str = "tm_id", name_column: str = "tm_name"
    ) -> DataFrame:
        """Add the brand name for the id in ``join_key``, as ``name_column``."""
        return lookup_join(
            df, self.read(TRADEMARK).toDF(join_key, name_column), join_key
        )

    def with_spu_name(self, df: DataFrame) -> DataFrame:
        """Add ``spu_name`` for ``spu_id``."""
        return lookup_join(
            df, self.read(SPU).withColumnRenamed("id", "spu_id"), "spu_id"
        )

    def with_category_name(self, df: DataFrame) -> DataFrame:
        """Add ``category3_name`` for ``category3_id``."""
        category_names = self.read(CATEGORY).selectExpr(
            "id AS category3_id", "name AS category3_name"
        )
        return lookup_join(df, category_names, "category3_id")


def derive_products_from_skus(skus: DataFrame) -> DataFrame:
    """Derive one product for each ``spu_id`` from its SKUs.

    The product name is the shortest prefix of the lexicographically greatest SKU name that ends
    in a space and has at least nine characters. It is empty if there is no such prefix.
    """
    products = skus.groupBy("spu_id").agg(
        F.count("*").alias("skus"),
        *(F.max(name).alias(name) for name in ("sku_name", "category3_id", "tm_id")),
    )
    name_length = F.locate(" ", "sku_name", _MIN_PRODUCT_NAME_LENGTH)
    return products.select(
        "spu_id",
        F.left("sku_name", name_length).alias("spu_name"),
        F.concat(F.lit("共"), F.col("skus").cast("string"), F.lit("个sku")).alias(
            "description"
        ),
        "category3_id",
        "tm_id",
    )
