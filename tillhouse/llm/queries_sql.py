"""Brute-force DuckDB SQL versions of some predefined queries, used as reference implementations in tests."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

_REACHABILITY_CTE = """reached AS (
    SELECT id, id AS other FROM nodes
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links,
    min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
sized AS (SELECT * FROM shingles JOIN nodes USING (id)),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, min(other) AS component_id FROM reached JOIN nodes USING (id) GROUP BY ALL
"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, list_contains($held_out, doc_id) AS held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
"""The held-out ids are passed as the ``$held_out`` list parameter because DuckDB has no CRC-32 function."""
