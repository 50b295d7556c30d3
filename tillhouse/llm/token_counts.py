"""Exact token counts for every prefix of a text.

Truncating a text changes how its end is tokenized, so prefix counts cannot be derived from the full
text's tokens; a longer prefix can even have fewer. In BPE, however, dropping the last token leaves
exactly the tokenization of the preceding text. A single dynamic programming pass therefore finds the
last token and count of each prefix: ``count[i] = count[i - len(last[i])] + 1``. Truncation and
token budget queries then become lookups in the stored counts.
"""

import json
import re
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    unpack_binary,
)
from tillhouse.llm.byte_bpe import (
    CACHE_SLICE_BYTES,
    WHITE_SPACE,
    WordCache,
    join_words_in_chunks,
    broadcast_tokenizer,
)
from tillhouse.llm.tasks import map_texts, apply_text_udf, to_valid_utf8

# Contractions that the pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_PAIR_CACHE_SIZE = 1 << 18


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each input row.

    The n-th element of ``prefix_tokens`` is the token count of the first n characters under the
    byte-level BPE tokenizer at ``tokenizer_path``, with no special tokens added. A special token's
    string inside a text counts as that token. Null or empty text produces an empty array.
    Texts are never truncated. Null ids and duplicate rows are preserved. No other
    column is read, and empty input produces an empty result.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = _compute_prefix_counts(batch["text"], definition.value)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(unpack_binary(batch["text"])[1]),
            "prefix_tokens": counts,
        }

    texts_df = docs.select(F.col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    return map_texts(
        texts_df,
        count_tokens,
        "doc_id long, n_bytes long, prefix_tokens array<int>",
        CACHE_SLICE_BYTES,
    )


def tokens_in_prefix(
    n_chars: Column | int | None = None, counts: str = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text by default."""
    length = (
        F.size(counts) if n_chars is None else F.least(F.lit(n_chars), F.size(counts))
    )
    return F.coalesce(F.get(counts, length.cast("int") - 1), F.lit(0)).cast("long")


def longest_prefix_within(
    budget: Column | int, counts: str = "prefix_tokens"
) -> Column:
    """Return the length in characters of the longest prefix that encodes to at most ``budget`` tokens."""
    position_from_end = F.array_position(
        F.transform(F.reverse(counts), lambda count: count <= budget), True
    )
    truncated_length = F.coalesce(
        F.size(counts) + 1 - F.nullif(position_from_end, F.lit(0)), F.lit(0)
    )
    return F.when(tokens_in_prefix(None, counts) <= budget, F.size(counts)).otherwise(
        truncated_length
    )


def truncate_to_budget(
    docs: DataFrame, budget: Column | int, tokenizer_path: str | None = None
) -> DataFrame:
    """Truncate ``text`` to its longest prefix that encodes to at most ``budget`` tokens.

    Decoding the leading tokens instead could split a character or keep less text than would fit.
    The budget may vary by row; a null or negative budget produces empty text. Null text stays null.
    All rows are preserved, including duplicates, and other columns are unchanged.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return _compute_prefix_counts(texts, definition.value)

    counts = apply_text_udf(
        count_tokens, "array<int>", to_valid_utf8(), size=CACHE_SLICE_BYTES
    ).alias("prefix_tokens")
    counts_df = docs.select(
        F.struct("*").alias("row"), F.lit(budget).alias("budget"), counts
    )
    truncated_text = F.left(
        to_valid_utf8("row.text"), longest_prefix_within(F.col("budget")).cast("int")
    )
    return counts_df.select(
        F.col("row").withField("text", truncated_text).alias("row")
    ).select("row.*")


def _compute_prefix_counts(texts: pa.Array, definition: str) -> pa.Array:
    deltas, offsets = _get_prefix_counter(definition)(texts)
    cumulative = lengths_to_offsets(deltas)
    counts = (
        cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)
    is_char_end = np.roll(unpack_binary(texts)[0] >> 6 != 2, -1)
    return to_list_array(
        counts[is_char_end], lengths_to_offsets(row_sums(is_char_end, offsets))
    )


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> WordCache:
    return WordCache(_PrefixTokenCounter(json.loads(definition)).steps)


class _PrefixTokenCounter:
    """Counts the tokens of each prefix of a word, byte by byte."""

    def __init__(self, definition: dict):
        self._token = vocab = definition["model"]["vocab"]
        self._length = {token_id: len(token) for token, token_id in vocab.items()}
        self._merge, self._made_from = {}, {}
        for rank, merge in enumerate(definition["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if vocab[left + right] in self._made_from:
                raise ValueError(
                    "Prefix counts need a vocabulary in which one merge makes each token"
                )
            self._merge[vocab[left], vocab[right]] = rank, vocab[left + right]
            self._made_from[vocab[left + right]] = rank, vocab[right]
        special_tokens = sorted(
            (added["content"] for added in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._remembered_growth = lru_cache(_PAIR_CACHE_SIZE)(self._grow)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def steps(self, words: pa.Array) -> pa.Array:
        """Return the change in token count at each byte of each word."""
        deltas = [
            np.diff(np.array(self._counts(text), np.int32))
            for text in join_words_in_chunks(words)
        ]
        return pack_binary(
            np.concatenate([np.zeros(0, np.int32), *deltas]), unpack_binary(words)[1]
        )

    def _counts(self, text: str) -> list[int]:
        counts, start = [0], 0
        for special_match in self._special.finditer(text):
            # A special token is tokenized as ordinary text until its last character is reached.
            self._extend(counts, text[start : special_match.end() - 1])
            counts.append(counts[-len(special_match[0])] + 1)
            start = special_match.end()
        self._extend(counts, text[start:])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append counts for each pre-token, then correct the prefixes that would be pre-tokenized differently."""
        corrections = {}
        spaces_start = None
        count_before_spaces = 0
        for piece, (start, end) in self._split(text):
            # The last space in a run belongs to the next pre-token, unless the text ends there.
            if spaces_start is not None and text[start] in WHITE_SPACE:
                run_counts = [count_before_spaces]
                self._extend_by_piece(
                    run_counts, self._split(text[spaces_start : start + 1])[0][0]
                )
                corrections[len(counts) - 1 + len(text[start].encode())] = run_counts[
                    -1
                ]
            if piece in _LONG_CONTRACTIONS:
                corrections[len(counts) + 1] = counts[-1] + 2
            spaces_start = start if text[end - 1] in WHITE_SPACE else None
            count_before_spaces = counts[-1]
            self._extend_by_piece(counts, piece)
        for index, count in corrections.items():
            counts[index] = count

    def _extend_by_piece(self, counts: list[int], piece: str) -> None:
        """Append a count for each byte, starting it as its own token and merging left until no merge applies."""
        token_lengths = self._length
        find_merge = self._remembered_growth
        last_tokens = []
        for token in map(self._token.__getitem__, piece):
            size = 1
            while size <= len(last_tokens):
                merged = find_merge(last_tokens[-size], token)
                if merged is None:
                    break
                token, size = merged, token_lengths[merged]
            last_tokens.append(token)
            counts.append(counts[-size] + 1)

    def _grow(self, prev_token: int, token: int) -> int | None:
        """Return the token that ``token`` merges into when the preceding text ends in ``prev_token``, or None.

        During BPE, that text ends in a single byte, then in successively longer right children of ``prev_token``.
        ``token`` merges with the first of these for which that merge takes priority over its merge to the left.
        """
        suffix, rank_limit, result = prev_token, inf, None
        while suffix is not None:
            rank, merged = self._merge.get((suffix, token), (inf, None))
            if rank < rank_limit:
                result = merged
            rank_limit, suffix = self._made_from.get(suffix, (None, None))
        return result
