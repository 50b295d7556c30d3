"""Token matching for titles that mix Chinese with alphabetic scripts.

A token is a single Han character, or a maximal run of other letters and decimal digits.
Tokens are lowercased before comparison.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}\p{IsHan}]+"


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, preserving their order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.lower(token),
    )


def matching_tokens(text: Column, query: Column | str) -> Column:
    """Return the tokens in ``text`` that also occur in ``query``, including duplicates."""
    query_tokens = _tokenize_query(query)
    return F.filter(tokenize(text), lambda token: F.array_contains(query_tokens, token))


def highlight_tokens(
    text: Column, query: Column | str, pre_tag: str = "<em>", post_tag: str = "</em>"
) -> Column:
    """Wrap tokens that match ``query`` in highlight tags, leaving the rest of the text unchanged."""
    query_tokens = _tokenize_query(query)

    def highlight_segment(segment: Column) -> Column:
        highlighted = F.concat(F.lit(pre_tag), segment, F.lit(post_tag))
        return F.when(
            F.array_contains(query_tokens, F.lower(segment)), highlighted
        ).otherwise(segment)

    segments = F.regexp_extract_all(
        text, F.lit(f"{_TOKEN_PATTERN}|{_SEPARATOR_PATTERN}"), 0
    )
    return F.array_join(F.transform(segments, highlight_segment), "")


def _tokenize_query(query: Column | str) -> Column:
    """Split a query as ``tokenize`` does, but without a lambda so Catalyst can constant-fold it."""
    tokens = F.regexp_extract_all(F.lit(query), F.lit(_TOKEN_PATTERN), 0)
    return F.split(F.lower(F.array_join(tokens, " ")), " ")
