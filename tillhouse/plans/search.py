"""Queries that search documents and sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import search
from tillhouse.operators.allocation import filter_allocatable
from tillhouse.operators.dimensions import Dimensions
from tillhouse.operators.joins import union_all
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.settings import ACTOR, USER_LABELS, TITLE_QUERY
from tillhouse.session import materialize
from tillhouse.sources.inputs import ShopInputs


def doc_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-scoring documents that match a title term and the actor."""
    documents_df = _load_documents(spark, data_dir)

    def get_page(direction: str, size: int) -> DataFrame:
        results_df = search.search_documents(
            documents_df, TITLE_QUERY, ACTOR, direction, size=size
        )
        return results_df.select(F.lit(direction).alias("direction"), "*").drop(
            "highlight"
        )

    return union_all(
        get_page(*request) for request in settings.DOCUMENT_PAGE_SIZES.items()
    )


def doc_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that contain any search term, with the matches highlighted."""
    return search.highlight_documents(_load_documents(spark, data_dir), TITLE_QUERY)


def sale_detail_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the report day's sales lines that match the keyword, with buyer details."""
    inputs = ShopInputs(spark, data_dir)
    pagination = (settings.SALE_PAGE, settings.SALE_PAGE_SIZE)
    matches_df = materialize(_load_matching_lines(inputs), "matches")
    return search.paginate_lines(
        matches_df, Dimensions.exported(inputs), USER_LABELS, *pagination
    )


def sale_detail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer age group and gender facets over all matches of ``sale_detail_search``."""
    inputs = ShopInputs(spark, data_dir)
    return search.compute_buyer_facets(
        _load_matching_lines(inputs), Dimensions.exported(inputs), USER_LABELS
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.current_documents(ShopInputs(spark, data_dir).table("search_docs"))


def _load_matching_lines(inputs: ShopInputs) -> DataFrame:
    lines_df = filter_allocatable(
        OrderHistory(inputs).created_on(settings.REPORT_DAY).pairs()
    )
    return search.filter_lines_by_keyword(lines_df, settings.SALE_KEYWORD)
