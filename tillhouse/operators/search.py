"""Search, pagination and facets for documents and sales lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.people import UserLabels
from tillhouse.functions.text import highlight_tokens, matching_tokens
from tillhouse.operators.dimensions import USER, Dimensions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import latest_per_key, top_rows
from tillhouse.operators.running import OrderedGroups, sum_before
from tillhouse.session import materialize

SORT_DIRECTIONS = {"desc": F.desc_nulls_last, "asc": F.asc_nulls_last}


def current_documents(puts: DataFrame) -> DataFrame:
    """Return the latest version of each document. Each put fully replaces the previous version."""
    return latest_per_key(puts, ["id"], "put_seq")


def fetch_documents(
    documents: DataFrame, ids: DataFrame | Collection[int]
) -> DataFrame:
    """Fetch documents by id, given a small collection or a DataFrame of any size with an ``id`` column."""
    if isinstance(ids, DataFrame):
        return documents.join(ids, "id", "left_semi")
    return documents.where(F.col("id").isin(*ids))


def search_documents(
    documents: DataFrame,
    query: str,
    actor: str,
    direction: str = "desc",
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    """Return one page of documents that list ``actor`` and whose title matches a token in ``query``.

    Results are sorted by stored score rather than relevance, with null scores last.
    ``highlight`` is the title with the matching tokens highlighted.
    """
    if direction not in SORT_DIRECTIONS:
        raise ValueError(
            f"Expected a direction among {tuple(SORT_DIRECTIONS)}, got {direction!r}"
        )
    has_actor = F.array_contains(F.col("actor_list.name"), actor)
    matches = documents.where(
        has_actor & (F.size(matching_tokens(F.col("name"), query)) > 0)
    )
    order_by = [SORT_DIRECTIONS[direction]("score"), "id"]
    page = top_rows(matches.select("id", "name", "score"), order_by, size, offset)
    return page.withColumn("highlight", highlight_tokens(F.col("name"), query))


def search_in_bulk(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Run many ``search_documents``-style queries in one pass over the documents, returning all pages.

    Each request has a unique ``request_id``, plus ``text``, ``actor``, ``direction`` and ``page_size``.
    Each match gets ``rank_no``, ``page_no``, ``highlight`` and the request's ``total`` match count.
    Requests that match much of the index are ranked across multiple tasks.
    """
    actors = F.explode(F.array_distinct("actor_list.name")).alias("actor")
    title = F.col("name")
    query = F.col("text")
    score = F.col("score")
    direction_error = F.raise_error(
        f"Expected a direction among {tuple(SORT_DIRECTIONS)}"
    )
    sign = (
        F.when(F.col("direction") == "desc", -1)
        .when(F.col("direction") == "asc", 1)
        .otherwise(direction_error)
    )
    sort_cols = {
        "unscored": score.isNull(),
        "not_a_number": sign * F.isnan(score).cast("int"),
        "signed_score": sign * F.nanvl(score, F.lit(0.0)) + 0.0,
    }
    matches = documents.select("id", title, score, actors).join(requests, "actor")
    matches = matches.where(F.size(matching_tokens(title, query)) > 0).withColumns(
        sort_cols
    )
    highlight = highlight_tokens(title, query).alias("highlight")
    matches = materialize(
        matches.select("request_id", "page_size", "id", score, highlight, *sort_cols),
        "matches",
    )
    groups = OrderedGroups.measure(matches, "request_id", [*sort_cols, "id"])
    ranked_df = groups.with_running(matches, ahead=sum_before(F.lit(1))).fillna(
        {"ahead": 0}
    )
    return lookup_join(
        ranked_df, matches.groupBy("request_id").count(), "request_id", hot=groups.hot
    ).selectExpr(
        "request_id",
        "int(ahead + 1) AS rank_no",
        "int(ahead div page_size + 1) AS page_no",
        "count AS total",
        "id",
        "score",
        "highlight",
    )


def highlight_documents(documents: DataFrame, query: str) -> DataFrame:
    """Return the highlighted title and hit count of each document whose title matches a token in ``query``."""
    title = F.col("name")
    return documents.select(
        "id",
        highlight_tokens(title, query).alias("highlight"),
        F.size(matching_tokens(title, query)).alias("hits"),
    ).where(F.col("hits") > 0)


def filter_lines_by_keyword(lines: DataFrame, keyword: str) -> DataFrame:
    """Return lines whose SKU name contains ``keyword``, ignoring case. An empty keyword matches all lines."""
    lines = lines.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "sku_price",
        "sku_name",
        "dt",
    )
    return (
        lines.where(F.lower("sku_name").contains(F.lower(F.lit(keyword))))
        if keyword
        else lines
    )


def paginate_lines(
    matches: DataFrame, dimensions: Dimensions, labels: UserLabels, page: int, size: int
) -> DataFrame:
    """Return one page (1-based) of lines sorted by id, with buyer attributes and the ``total`` match count.

    ``matches`` is read more than once, so it should come from a materialized table.
    """
    if page < 1:
        raise ValueError("Pages are counted from 1")
    lines = top_rows(matches, ["order_detail_id"], size, offset=(page - 1) * size)
    dimensions = dimensions.narrowed_to(lines)
    buyers = dimensions.read(USER).select(
        F.col("id").alias("user_id"),
        labels.gender_name().alias("user_gender"),
        "birthday",
        "user_level",
    )
    enriched_lines = dimensions.with_sku_columns(
        lookup_join(lines, buyers, "user_id"), "tm_id"
    )
    return enriched_lines.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "user_gender",
        labels.age(day=F.col("dt")).alias("user_age"),
        "user_level",
        "sku_price",
        "sku_name",
        F.col("tm_id").alias("sku_tm_id"),
        "dt",
        matches.agg(F.count("*")).scalar().alias("total"),
    ).orderBy("order_detail_id")


def compute_buyer_facets(
    matches: DataFrame, dimensions: Dimensions, labels: UserLabels
) -> DataFrame:
    """Compute the count and share of matching lines for the buyer age group and gender facets."""
    buyers = dimensions.with_user(
        matches.groupBy("user_id", "dt").count(), labels, F.col("dt")
    )
    facets = (
        buyers.withColumnsRenamed({"user_age_group": "age", "user_gender": "gender"})
        .unpivot("count", ["age", "gender"], "facet", "name")
        .groupBy("facet", "name")
        .agg(F.sum("count").alias("value"))
    )
    return facets.withColumn(
        "share", F.col("value") / F.sum("value").over(Window.partitionBy("facet"))
    )
