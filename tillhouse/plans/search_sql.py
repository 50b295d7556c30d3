"""DuckDB reference SQL for the search queries."""

from tillhouse.plans.shared_sql import PRODUCTS, SALES, USERS, build_query

_IS_SEARCH_TERM = "lower(piece) IN ('vreluna', '岚', '砚')"

_TITLES = (
    rf"""titles AS (
    SELECT *, regexp_extract_all(name, '(?s)(?:[^\P{{L}}\p{{Han}}]|\p{{Nd}})+|.') AS pieces,
        len(list_filter(pieces, lambda piece: {_IS_SEARCH_TERM}))::INT AS hits
    FROM search_docs QUALIFY put_seq = max(put_seq) OVER (PARTITION BY id))""",
)

_MATCHES = (
    *SALES,
    *USERS,
    """matches AS (
    SELECT * FROM sales LEFT JOIN users USING (user_id)
    WHERE dt = '2024-06-18' AND contains(lower(sku_name), 'max'))""",
)

TOP_AND_BOTTOM_DOCUMENTS = build_query(
    """
    SELECT 'desc' AS direction, row_number() OVER (ORDER BY score DESC NULLS LAST, id)::INT AS rank_no, *
    FROM found QUALIFY rank_no <= 20
    UNION ALL
    SELECT 'asc', row_number() OVER (ORDER BY score NULLS LAST, id)::INT AS rank_no, *
    FROM found QUALIFY rank_no <= 10""",
    _TITLES,
    (
        """found AS (
        SELECT id, name, score FROM titles
        WHERE hits > 0 AND len(list_filter(actor_list, lambda a: a.name = 'Odrin Skavu')) > 0)""",
    ),
)

HIGHLIGHTED_TITLES = build_query(
    f"""
    SELECT id, array_to_string(list_transform(pieces,
        lambda piece: if({_IS_SEARCH_TERM}, '<em>' || piece || '</em>', piece)), '') AS highlight, hits
    FROM titles WHERE hits > 0""",
    _TITLES,
)

PAGINATED_LINES = build_query(
    """
    SELECT order_detail_id, order_id, user_id, sku_id, user_gender, user_age, user_level, sku_price,
        sku_name, tm_id AS sku_tm_id, dt, count(*) OVER () AS total
    FROM matches LEFT JOIN products USING (sku_id)
    ORDER BY order_detail_id LIMIT 10 OFFSET 10""",
    _MATCHES,
    PRODUCTS,
)

BUYER_FACETS = build_query(
    """
    SELECT facet, name, count(*) AS value, count(*) / (SELECT count(*) FROM matches) AS share
    FROM (
        SELECT unnest(['age', 'gender']) AS facet, unnest([user_age_group, user_gender]) AS name
        FROM matches)
    GROUP BY facet, name""",
    _MATCHES,
)
