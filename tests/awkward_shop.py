"""Generate a small random shop dataset with a high rate of edge cases.

Keys and timestamps are drawn from short lists, so ties, duplicates and boundary values are frequent.
All data, including the malformed JSON, is synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_cdc_message,
    line,
    money,
    order,
    make_raw_cdc_message,
    make_raw_log,
    timestamp_string_at,
)

MALFORMED_BODIES = [
    None,
    "",
    "probe",
    "[{}]",
    "7",
    '{"table":',
    "{'ts':1}",
    '{"ts":1} tail',
    "{}{}",
]
TIME_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    -3,
    4.999,
    15,
    19.999,
    20,
    -15,
    -20,
    600,
    -600,
    600.001,
    -600.001,
    2 * DAY,
]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "3",
    " 2",
    "02 ",
    "0",
    "2件",
    "1.0",
    "-1",
    "",
    "2\n",
    "1234567",
    None,
]
NAMES = [
    "Vreluna Max 7 red",
    "maximal",
    "岚砚 vreluna_2",
    "vrelunas MAX",
    "b_c",
    "😀" * 9 + " x",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    orders, lines = _generate_orders_and_lines(rng)
    return {
        "order_info": orders,
        "order_detail": lines,
        "app_log": _generate_logs(rng),
        "db_changes": _generate_cdc_messages(rng),
        "search_docs": _generate_documents(rng),
        **_generate_dimensions(rng),
    }


def _random_key(rng: Random, num_keys: int) -> int | None:
    """Return a random key, skewed towards the hot key 1, that may be null or unmatched."""
    return rng.choice([1] * (num_keys // 2) + [*range(1, num_keys + 2), None])


def _generate_orders_and_lines(rng: Random) -> tuple[list[dict], list[dict]]:
    choice = rng.choice
    event_times = [
        -3 * DAY - 1,
        -3 * DAY,
        -DAY,
        -10 * HOUR - 0.5,
        0,
        0,
        0,
        10 * HOUR,
        6 * DAY,
        -9 * DAY,
    ]
    orders, lines = [], []
    line_ids = rng.sample(range(1, 2000), 1000)
    for order_id in range(1, 91):
        created_at = choice(event_times) + choice([0, 0, 1, 4, 5])
        arrived_at = created_at + choice([0, 0, 0.5, 4, 5, 9, HOUR])
        items = [
            (
                choice([0, 0.1, 10, 10, 19.99, 250, 250, -1, None]),
                choice(QUANTITIES[: choice([5, 5, 99])]),
            )
            for _ in range(80 if order_id == 1 else choice([0, 1, 2, 3, 5]))
        ]
        line_amounts = [
            money(max(p or 0, 0)) * int(n) for p, n in items if n in QUANTITIES[:8]
        ]
        original_total = choice(
            [sum(line_amounts)] * 9 + [sum(line_amounts[:2]), 0, 0.01, -5, None]
        )
        final_total = choice(
            [
                100,
                0.05,
                77.77,
                77.77,
                0,
                original_total,
                original_total,
                "99999999999999.99",
                -1,
                None,
            ]
        )
        if order_id == 1:
            original_total = sum(line_amounts)
            final_total = 1000
        for delay in choice(
            [
                [0],
                [0],
                [0],
                [0],
                [0, 0],
                [0, 1],
                [0, 3 * HOUR],
                [] if order_id > 1 else [0],
            ]
        ):
            if delay or not orders or orders[-1]["id"] != order_id:
                create_time = (
                    created_at if order_id == 1 else choice([created_at] * 12 + [None])
                )
                header = order(
                    order_id,
                    arrived_at + delay,
                    final_total,
                    original_total,
                    create_time,
                    **_generate_order_attributes(rng),
                )
            orders.append(header)
        gaps = TIME_GAPS_SECONDS[: 5 if order_id == 1 else choice([5, 99])]
        for price, quantity in items:
            detail = line(
                line_ids.pop(), order_id, arrived_at + choice(gaps), price, quantity
            )
            detail |= {
                "sku_id": _random_key(rng, 12),
                "sku_name": choice(NAMES),
                "create_time": timestamp_at(0.25),
            }
            late_duplicate = detail | {
                "arrived_at": detail["arrived_at"] + timedelta(seconds=choice([1, DAY]))
            }
            lines += choice(
                [[detail]] * 8
                + [[detail, detail], [detail, late_duplicate | {"order_id": 2}]]
            )
    lines += [
        line(line_ids.pop(), None, choice(event_times), sku_id=1) for _ in range(3)
    ]
    return orders, lines


def _generate_order_attributes(rng: Random) -> dict:
    choice = rng.choice
    return {
        "user_id": _random_key(rng, 20),
        "province_id": _random_key(rng, 3),
        "order_status": choice(["1001", "1002", "1002", "1003", "1004", " 1001", None]),
        "benefit_reduce_amount": money(choice([0, 0, 0, 5, None])),
        "feight_fee": money(choice([0, 0, 0, 5, -1])),
        "order_comment": choice(['say "hi"\r\n😀', "", None]),
        "parent_order_id": choice([None, None, 1, rng.randint(1, 95)]),
        "operate_time": choice([None, timestamp_at(0), timestamp_at(14 * HOUR)]),
    }


def _generate_logs(rng: Random) -> list[dict]:
    choice = rng.choice
    logs = []
    for log_id in rng.sample(range(1, 1000), 500):
        event_time = (
            choice([-2, -1, 0, 0, 1, 9]) * DAY
            + choice([-10, -1, 0, 0.5, 1, 6, 13.999]) * HOUR
        )
        event_time += choice([0, 0, 0.001])
        millis = round(timestamp_at(event_time).timestamp() * 1000)
        payload = {
            "common": {
                "mid": choice(
                    ["hot"] * 5
                    + ["a", "A", "b", "c", f"m{log_id % 40}", 17, "", None, {}]
                ),
                "uid": choice(["1", "02", "3", 4, "x", "", None, str(log_id % 25)]),
                "ch": choice(["web", "Web", "", None]),
                "ar": choice(["1", True]),
            },
            "start": choice([{}, {}, {"entry": "icon"}, {}, {}, None, "{}", [{}]]),
            "ts": choice(
                [millis] * 20
                + [str(millis), millis // 1000, millis * 1000, -1, "n/a", 1.5]
            ),
        }
        if log_id % 97 == 0:
            payload["ts"] = 4_000_000_000_000
        body = json.dumps(payload, indent=choice([None, 1]))
        body = choice(
            [body] * 15
            + [body.replace("start", "st\\u0061rt"), choice(MALFORMED_BODIES)]
        )
        received_at = event_time + choice(
            [0, 0, 0, 1800, HOUR, -HOUR, DAY, DAY + 0.001, 3 * DAY]
        )
        logs.append(
            make_raw_log(
                log_id,
                choice([body] * 9 + [logs[-1]["body"] if logs else body]),
                received_at,
            )
        )
    return logs


def _generate_cdc_messages(rng: Random) -> list[dict]:
    choice = rng.choice
    midnight = 11 * DAY + 14 * HOUR
    event_times = [
        midnight + offset for offset in (-HOUR, -5, -1, 0, 0, 1, 4, 5, 700, HOUR)
    ]
    events = [
        event
        for id in range(80, 130)
        for event in _generate_order_events(rng, id, choice(event_times))
    ]
    for _ in range(260):
        table, data = _generate_dimension_change(rng)
        op = choice(
            ["insert", "insert", "update", "update", "delete", "bootstrap-insert", None]
        )
        events.append(
            (
                table,
                op,
                choice([data] * 15 + [{}, None, "{}", {"ID": 1}]),
                choice(event_times),
            )
        )
    events += rng.sample(events, 30)
    positions = iter(
        rng.sample(range(1, 10_000), 2 * len(events) + 2 * len(MALFORMED_BODIES))
    )
    messages = []
    for table, op, data, arrived_at in events:
        rows = choice([[data]] * 8 + [[None, data, data], [], data])
        maxwell = make_cdc_message(next(positions), table, op, data, arrived_at)
        canal = make_cdc_message(
            next(positions), table, op and op.upper(), rows, arrived_at, "canal"
        )
        messages += choice(
            [[maxwell, canal]] * 12
            + [[maxwell], [canal], [maxwell, maxwell, canal, canal]]
        )
    for topic in ("maxwell", "canal"):
        messages += [
            make_raw_cdc_message(next(positions), body, choice(event_times), topic)
            for body in MALFORMED_BODIES
        ]
    return messages


def _generate_order_events(
    rng: Random, order_id: int, event_time: float
) -> list[tuple]:
    choice = rng.choice
    header = {
        "id": choice([order_id] * 9 + [str(order_id), "x"]),
        "user_id": choice([1, 2, 50, 50, "51", 51, 52, None, "?"]),
        "order_status": choice(["1001"] * 6 + [1001, "1002"]),
        "final_total_amount": choice([100, "0.05", "10.005", 77.77, 77.77, -1, "much"]),
        "original_total_amount": choice([30, "30.00", 30, 20, 0]),
        "benefit_reduce_amount": choice([0, 5, -1]),
        "create_time": choice(
            [timestamp_string_at(event_time), timestamp_string_at(event_time - 1)] * 6
            + ["0000-00-00 00:00:00"]
        ),
        "expire_time": choice(
            [timestamp_string_at(event_time + 60)] * 8
            + [timestamp_string_at(event_time - HOUR), "2024-02-30 00:00:00"]
        ),
    }
    update = header | {
        "order_status": choice(["1002", "1003", "1004"]),
        "operate_time": choice(
            [
                timestamp_string_at(event_time + 60),
                timestamp_string_at(event_time + 60),
                timestamp_string_at(event_time + 61),
                None,
            ]
        ),
    }
    activity_order = {
        "id": order_id // 2,
        "activity_id": _random_key(rng, 3),
        "order_id": order_id,
    }
    events = [
        ("order_info", "insert", header, event_time),
        (
            "order_info",
            choice(["update"] * 5 + ["delete"]),
            update,
            event_time + choice([-HOUR, 9, 660, 661]),
        ),
        ("activity_order", "insert", activity_order, event_time),
    ]
    for line_index in range(3):
        detail = {
            "id": order_id * 10 + line_index,
            "order_id": order_id,
            "sku_id": _random_key(rng, 12),
        }
        detail |= {
            "order_price": choice([10, "10.00"]),
            "sku_num": choice(["1"] * 9 + [1, " 1", "x"]),
        }
        events.append(
            (
                "order_detail",
                "insert",
                detail,
                event_time + choice(TIME_GAPS_SECONDS[:-1]),
            )
        )
    return events


def _generate_dimension_change(rng: Random) -> tuple[str, dict]:
    choice = rng.choice
    user = {
        "user_level": choice(["1", 2]),
        "gender": "M",
        "birthday": choice(["2004-07-06", "0000-00-00"]),
    }
    sku = {
        "price": choice([5, "6.505", None]),
        "tm_id": _random_key(rng, 3),
        "spu_id": _random_key(rng, 3),
    }
    user_changes = [
        (
            "user_info",
            {"id": _random_key(rng, 6), "email": "made-up@example.invalid", **user},
        )
    ]
    sku_changes = [
        ("sku_info", {"id": _random_key(rng, 12), "category3_id": "2", **sku})
    ]
    other_changes = [
        ("spu_info", {"id": _random_key(rng, 4), "spu_name": choice(NAMES)}),
        (
            "base_trademark",
            {"tm_id": str(_random_key(rng, 3)), "tm_name": choice(NAMES)},
        ),
        (
            "base_category3",
            {"id": _random_key(rng, 3), "name": choice(NAMES), "category2_id": "7"},
        ),
        (
            "base_province",
            {"id": choice([3, 4]), "name": choice(NAMES), "area_code": 110},
        ),
        ("activity_info", {"id": _random_key(rng, 4), "activity_name": choice(NAMES)}),
        (
            choice(["cart_info", "Cart_Info", "购物车/=%", ""]),
            {"id": _random_key(rng, 9)},
        ),
    ]
    return choice(user_changes * 4 + sku_changes * 3 + other_changes)


def _generate_documents(rng: Random) -> list[dict]:
    choice = rng.choice
    actors = [
        {"id": 1, "name": "Odrin Skavu"},
        {"id": 2, "name": "odrin skavu"},
        {"id": 3},
        None,
    ]
    return [
        {
            "put_seq": put_seq,
            "id": choice([7, rng.randint(1, 150), rng.randint(1, 150)]),
            "name": choice([*NAMES, "VRELUNA-砚\nvreluna2 <b>"]),
            "score": choice([1.0, 1.0, 7.5, -2.0, float("nan"), float("inf"), None]),
            "actor_list": choice(
                [actors, actors[:1] * 2, actors[:1], actors[1:], [], None]
            ),
        }
        for put_seq in rng.sample(range(1000), 200)
    ]


def _generate_dimensions(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    birthdays = [
        date(2024, 7, 1) - timedelta(days) for days in (7299, 7300, 11314, 11315, -400)
    ]
    holidays = [
        (2024, 5, 20240610, 20240618),
        (2024, 2, 20240618, 20240619),
        (2024, None, 20240601, 20240630),
        (2024, 1, 20240620, 20240610),
        (2023, 9, 20231231, 20240102),
        (2024, 3, None, 20241231),
    ]
    return {
        "user_info": [
            {
                "id": id,
                "user_level": "1",
                "birthday": choice([*birthdays, None]),
                "gender": gender,
            }
            for id, gender in enumerate(["F", "M", "m", "", None] * 4)
        ],
        "sku_info": [
            {
                "id": id,
                "price": money(9),
                "sku_name": choice(NAMES),
                "create_time": timestamp_at(0.000001),
            }
            | {
                name: _random_key(rng, 4)
                for name in ("spu_id", "tm_id", "category3_id")
            }
            for id in [*range(1, 13), -(2**63), 2**63 - 1]
        ],
        "spu_info": [{"id": id, "spu_name": choice(NAMES)} for id in (1, 2, 3)],
        "base_category3": [{"id": id, "name": "same"} for id in (1, 2, 3)],
        "base_trademark": [
            {"tm_id": id, "tm_name": choice(NAMES)} for id in (1, 1, 2, 2, 3, None)
        ],
        "base_province": [
            {"id": id, "name": choice(["East", None]), "iso_code": choice(NAMES)}
            for id in (1, 1, 1, 2, 2, None)
        ],
        "holiday_year": [
            dict(
                zip(("year_id", "holiday_id", "start_date_id", "end_date_id"), holiday)
            )
            for holiday in holidays * 2
        ],
    }
