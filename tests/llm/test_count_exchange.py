"""Test that every block receives the global counts of its keys, directly or through relays."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillhouse.llm.arrays import mix64
from tillhouse.llm.count_exchange import PACKED_COUNTS_SCHEMA, CountExchange

NUM_BLOCKS = 50


@pytest.mark.parametrize(
    ("rows_per_block", "span"), [(NUM_BLOCKS, 1), (NUM_BLOCKS - 1, 8)]
)
def test_exchanged_counts_match_global_counts(spark, rows_per_block, span):
    rng = np.random.default_rng(0)
    # One hot key makes up a third of the data. One block is empty, and the last span has no duplicate keys.
    keys = [
        mix64(np.maximum(rng.integers(-5000, 10_000, 300), 1))
        for _ in range(NUM_BLOCKS - 2)
    ]
    keys += [mix64(np.arange(0)), mix64(np.arange(20_000, 20_300))]
    exchange = CountExchange.between(NUM_BLOCKS, rows_per_block)
    requests = pa.concat_tables(exchange.questions(*block) for block in enumerate(keys))
    responses = exchange.answers(
        spark.createDataFrame(requests, PACKED_COUNTS_SCHEMA), tasks=3
    ).toArrow()

    expected_counts = Counter(np.concatenate(keys).tolist())
    assert exchange.span == span
    for block, block_keys in enumerate(keys):
        lookup_counts = exchange.count_of(responses.filter(pc.field("block") == block))
        assert lookup_counts(block_keys).tolist() == [
            expected_counts[key] for key in block_keys.tolist()
        ]


def test_requests_stay_densely_packed_with_millions_of_blocks():
    keys = mix64(np.arange(700_000))
    requests = CountExchange.between(25_000_000, 32_768).questions(24_999_999, keys)
    assert requests.num_rows == 5000
    assert requests.nbytes < 13 * len(keys)
