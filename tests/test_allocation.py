"""Test payment allocation across an order's lines."""

import pytest

from tests.compare import assert_rows, collect_rows
from tests.rows import append_input_rows, line, money, order
from tillhouse.operators.allocation import with_rejection_reason
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.waiting import SLIDING_JOIN_WINDOW, TEN_MINUTE_JOIN_WINDOW


def make_order_history(inputs, orders: list[dict], lines: list[dict]) -> OrderHistory:
    append_input_rows(inputs.path, "order_info", orders)
    append_input_rows(inputs.path, "order_detail", lines)
    return OrderHistory(inputs)


def test_allocations_match_hand_computed_amounts(inputs):
    cases = [
        # (amount paid, original total, line prices, expected allocations)
        (100, 30, [10, 10, 10], ["33.33", "33.33", "33.34"]),
        (100, 30, [10, 10], ["33.33", "33.33"]),
        (100, 30, [10, 10, 10, 0], ["33.33", "33.33", "33.34", 0]),
        (100, 30, [10, 10, 10, 10], ["33.33", "33.33", "33.34", "33.33"]),
        (0.05, 2, [1, 1], ["0.03", "0.02"]),
        (1, 0.3, [0.1, 0.1, 0.1], ["0.33", "0.33", "0.34"]),
        (0.02, 4, [1, 1, 1, 1], ["0.01", "0.01", "0.01", "-0.01"]),
        (5, 0, [0, 0], [5, 0]),
        (5, 0, [1, 0], [None, 0]),
    ]
    orders, lines, expected = [], [], []
    for order_id, (final, original, prices, amounts) in enumerate(cases):
        orders.append(order(order_id, final=final, original=original))
        for price, amount in zip(prices, amounts):
            expected.append((len(lines), money(amount)))
            lines.append(line(len(lines), order_id, price=price))
    sales_df = make_order_history(inputs, orders, lines[::-1]).sales()
    assert_rows(sales_df.select("order_detail_id", "final_detail_amount"), expected)


def test_hot_key_order_allocations_sum_to_exact_total(inputs, small_hot_keys):
    lines = [
        line(i * 7919 % 3001, price="0.07", sku_num=str(i % 4)) for i in range(3000)
    ]
    hot_order = order(
        1,
        final="999.99",
        original=sum(row["order_price"] * int(row["sku_num"]) for row in lines),
    )
    sales_df = make_order_history(inputs, [hot_order], lines).sales()
    totals_df = sales_df.selectExpr(
        "sum(final_detail_amount)", "count_if(closes_order)"
    )
    assert_rows(totals_df, [(money("999.99"), 1)])


def test_each_rejected_line_has_a_reason(inputs):
    orders = [
        order(1),
        order(2, created=None),
        order(3, final=-1),
        order(4, original=None),
    ]
    lines = [line(i, i) for i in range(1, 6)] + [
        line(6, price=None),
        line(7, sku_num="2件"),
    ]
    validated_df = with_rejection_reason(
        make_order_history(inputs, orders, lines).pairs("left")
    )
    reasons = [
        None,
        "no_time",
        "bad_total",
        "bad_total",
        "no_header",
        "bad_price",
        "bad_quantity",
    ]
    assert_rows(
        validated_df.select("order_detail_id", "reason"), list(enumerate(reasons, 1))
    )


@pytest.mark.parametrize(
    ("wait", "paired", "lost"),
    [
        (SLIDING_JOIN_WINDOW, [-15, 19.999], [-15.001, 20]),
        (TEN_MINUTE_JOIN_WINDOW, [-596, 604], [-596.001, 604.001]),
    ],
)
def test_join_window_boundaries(inputs, wait, paired, lost):
    lines = [line(i, arrived=arrived) for i, arrived in enumerate(paired + lost)]
    sales_df = make_order_history(
        inputs, [order(1, arrived=4)], lines
    ).sales_as_streamed(wait)
    assert sorted(collect_rows(sales_df.select("order_detail_id"))) == [(0,), (1,)]
