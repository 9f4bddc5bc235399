"""Generators for small random tables with far more data quality issues than real data.

All data here, including the deliberately corrupted CSV text, is synthetic test data.
"""

import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.schema import (
    CHANGE_SCHEMA,
    DEMOGRAPHICS,
    EXPORT_TYPES,
    FEED_SCHEMA,
    FLAGS,
    LINE_SCHEMA,
    NUMERIC_PREDICTORS,
    PANEL_SCHEMA,
)

MODEL_TABLES = ("model_formulas", "saved_models", "demographic_weights")

SCHEMAS = {
    "purchase_lines": to_arrow_schema(LINE_SCHEMA),
    "purchase_feed": to_arrow_schema(FEED_SCHEMA),
    "household_weeks": to_arrow_schema(PANEL_SCHEMA),
    "purchase_changes": to_arrow_schema(CHANGE_SCHEMA),
    "purchase_csv": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "till_exports": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "model_formulas": {"model_name": pa.string(), "formula_text": pa.string()},
    "saved_models": {
        "model_name": pa.string(),
        **dict.fromkeys(["intercept", *NUMERIC_PREDICTORS], pa.float64()),
    },
    "demographic_weights": {"term": pa.string(), "weight": pa.float64()},
    "lineitem": {"l_orderkey": pa.int64(), "l_partkey": pa.int64()},
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
    },
    "part": {"p_partkey": pa.int64(), "p_type": pa.string()},
}

HOT_HOUSEHOLD = 2**63 - 1
COMMON_COMMODITIES = [
    "EGGS",
    "MILK",
    "BREAD",
    "SOUP, CANNED",
    '12" PIZZA',
    "ｚ",
    "😀",
    "",
]
RARE_COMMODITIES = [
    "eggs",
    " Eggs ",
    "EGGS\t",
    "ＥＧＧＳ",
    "eggſ",
    "NA",
    "a\\",
    "#1",
    None,
    "x" * 5000,
]
LEVELS = ["A", "a", "", "ｚ", "😀", " b,c ", 'q"=r', "NA", "two\nlines"]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    lines = _generate_purchase_lines(rng, 700, range(575, 690), first_id=100)
    return {
        "purchase_lines": lines,
        "purchase_feed": _feed(rng, lines),
        "purchase_csv": _generate_exports(rng),
        "household_weeks": _generate_panel(rng),
        **_generate_order_history(rng),
        **_generate_model_tables(rng),
        "purchase_changes": _generate_change_feed(rng, lines),
        "till_exports": _generate_exports_with_varied_headers(rng),
    }


def with_empty_data_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with all but the model tables emptied."""
    return {name: rows if name in MODEL_TABLES else [] for name, rows in tables.items()}


def with_empty_model_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with ``saved_models`` and ``demographic_weights`` emptied."""
    return tables | {"saved_models": [], "demographic_weights": []}


def remap_days(
    tables: dict[str, list[dict]], map_day: Callable
) -> dict[str, list[dict]]:
    """Apply ``map_day`` to each non-null, non-zero ``day_no`` in ``purchase_lines``."""
    lines = [
        line | {"day_no": line["day_no"] and map_day(line["day_no"])}
        for line in tables["purchase_lines"]
    ]
    return tables | {"purchase_lines": lines}


def write(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _inject_nulls(
    rng: random.Random, row: dict, null_rate: float, exclude: tuple = ()
) -> dict:
    return {
        k: None if k not in exclude and rng.random() < null_rate else v
        for k, v in row.items()
    }


def _generate_purchase_lines(
    rng: random.Random, n_baskets: int, days: range, first_id: int
) -> list[dict]:
    open_days = [day for day in days if day % 11 not in (0, 1)]
    rows = []
    for basket_id in range(n_baskets):
        household = (
            HOT_HOUSEHOLD if rng.random() < 0.33 else int(rng.triangular(-5, 40, 0))
        )
        in_order_day = open_days[basket_id * len(open_days) // n_baskets]
        day = rng.choice(open_days) if rng.random() < 0.1 else in_order_day
        for _ in range(rng.randint(1, 5)):
            commodities = (
                COMMON_COMMODITIES if rng.random() < 0.93 else RARE_COMMODITIES
            )
            row = {
                "household_key": household if rng.random() < 0.98 else 3,
                "basket_id": basket_id,
                "day_no": day if rng.random() < 0.95 else rng.choice(open_days),
                "product_id": int(rng.paretovariate(0.4)) % 10**9,
                "department": rng.choice(["DAIRY", "dairy", "", " ", "ｚ", "😀"]),
                "commodity_desc": "EGGS" if household == 7 else rng.choice(commodities),
                "net_spend_amt": rng.randint(-200, 2000) / 100,
                "loy_card_disc": -rng.randint(0, 3) / 4,
                **{
                    name: rng.choice(LEVELS) if household % 3 else None
                    for name in DEMOGRAPHICS
                },
            }
            row = _inject_nulls(rng, row, 0.05)
            row |= {8: {"day_no": None}, 9: {"basket_id": None}}.get(household, {})
            rows += [row] * (2 if rng.random() < 0.05 else 1)
    rows = [{"line_id": first_id + 3 * index, **row} for index, row in enumerate(rows)]
    rng.shuffle(rows)
    return rows


def _feed(rng: random.Random, lines: list[dict]) -> list[dict]:
    feed_lines = _generate_purchase_lines(rng, 80, range(690, 704), first_id=10**6)
    feed_lines[0]["day_no"] = max(line["day_no"] or 0 for line in lines) + 14
    corrections = [
        {"household_key": 77},
        {"household_key": None},
        {"commodity_desc": "EGGS"},
        {"commodity_desc": None},
        {"day_no": 640},
        {"net_spend_amt": None},
        {},
    ]
    lines_to_correct = rng.sample(lines, 40) + rng.sample(feed_lines[1:], 40)
    feed_lines += [
        rng.choice(lines_to_correct) | rng.choice(corrections) for _ in range(200)
    ]
    feed_lines += [
        line | {"household_key": 1}
        for line in lines + feed_lines
        if line["household_key"] == 12
    ]
    messages = [
        {"feed_offset": 5 * offset - 100, "received_day": 705, **line}
        for offset, line in enumerate(feed_lines)
    ]
    messages += rng.sample(messages, 30)
    rng.shuffle(messages)
    return messages


def _generate_change_feed(rng: random.Random, lines: list[dict]) -> list[dict]:
    """Generate upserts, plus deletes for a household, two days, unknown IDs and a future-dated line."""
    new_lines = _generate_purchase_lines(rng, 60, range(690, 700), first_id=10**6)
    future_line = new_lines[0] | {"day_no": 900}
    lines_to_delete = [
        line
        for line in lines
        if line["household_key"] == 5 or line["day_no"] in (575, 675)
    ]
    lines_to_upsert_or_delete = rng.sample(lines, 30) + rng.sample(new_lines[1:], 30)
    changes = [(line, False) for line in [*new_lines, future_line]] + [
        (line, True) for line in lines_to_delete
    ]
    changes += [
        (rng.choice(lines_to_upsert_or_delete) | {"commodity_desc": "EGGS"}, n % 3 > 0)
        for n in range(150)
    ]
    changes += [({"line_id": future_line["line_id"]}, True), ({"line_id": -1}, True)]
    messages = [
        {"feed_offset": offset, "received_day": 705, "deleted": deleted, **line}
        for offset, (line, deleted) in enumerate(changes)
    ]
    messages += rng.sample(messages, 30)
    rng.shuffle(messages)
    return messages


def _generate_export_lines(
    rng: random.Random, n_baskets: int, columns: list[str]
) -> list[str | None]:
    edge_case_fields = [
        "+4",
        "1e3",
        " 5",
        "5.",
        ".5",
        "-",
        "٣",
        '"4,75"',
        "9" * 19,
        "9" * 400,
        "611.5",
    ]
    edge_case_fields += [
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        '""""',
        '"\\"',
        "na",
        "\x1f",
        "a\x00b",
        " ",
    ]

    def format_csv_field(value) -> str:
        text = rng.choice(["", "NA", "NaN"]) if value is None else str(value)
        text = text.replace("\n", "\r")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    csv_lines, header = [], ",".join(columns)
    for line in _generate_purchase_lines(rng, n_baskets, range(600, 660), first_id=0):
        fields = [format_csv_field(line[name]) for name in columns]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
        text = ",".join(fields)
        malformed_lines = [
            None,
            "",
            "  ",
            header,
            text + ",x",
            text + text,
            text[: len(text) // 2],
        ]
        csv_lines.append(rng.choice(malformed_lines) if rng.random() < 0.1 else text)
    return csv_lines


def _files_to_rows(files: dict[int, list[str | None]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_exports(rng: random.Random) -> list[dict]:
    header = ",".join(EXPORT_TYPES)
    csv_lines = _generate_export_lines(rng, 250, list(EXPORT_TYPES))
    valid_line = "-9223372036854775808,007,0640,-0,,EGGS,-0.00,1,,,,,,,"
    files = {
        -1: [header],
        2: [header, *csv_lines[:500]],
        3: [None, *csv_lines[500:]],
        4: [valid_line, valid_line],
    }
    return _files_to_rows(files)


def _generate_exports_with_varied_headers(rng: random.Random) -> list[dict]:
    columns = [
        "basket_id",
        "household_key",
        "day_no",
        "commodity_desc",
        "department",
        "product_id",
    ]
    headers = [
        '\ufeff"BASKET_ID",Household_Key,DAY,commodity_desc,"A,""B""",',
        "basket_id,household_key,day_no,commodity_desc,day,household_key",
        "basket_id,household_\u212aey,day,commodity_desc,department,product_id",
        "basket_id,household_key, day,commodity_desc,department,product_id",
        'basket_id,household_key,day,commodity_desc,"department,product_id',
        None,
    ]
    files = {
        n: [header, *_generate_export_lines(rng, 20, columns)]
        for n, header in enumerate(headers)
    }
    shuffled_columns = rng.sample(list(EXPORT_TYPES), len(EXPORT_TYPES))
    files[-1] = [
        ",".join(shuffled_columns),
        *_generate_export_lines(rng, 100, shuffled_columns),
    ]
    headerless_rows = [{"file_id": 9, "line_no": 2, "line_text": ",".join(columns)}]
    return _files_to_rows(files) + headerless_rows


def _generate_panel(rng: random.Random) -> list[dict]:
    rows = []
    for household in [*range(-20, 280), HOT_HOUSEHOLD]:
        line_count = (
            60_000 if household in (5, 6) else int(rng.lognormvariate(4.5, 0.8))
        )
        demographics = dict.fromkeys(DEMOGRAPHICS)
        if rng.random() < 0.55:
            demographics = {
                name: rng.choice(LEVELS[i : i + 3])
                for i, name in enumerate(DEMOGRAPHICS)
            }
            demographics["kid_category_desc"] = (
                "some" if demographics["hh_comp_desc"] == "😀" else "none"
            )
            if household % 90 == 1:
                demographics["age_desc"] = f"only {household}"
        spend = rng.uniform(5, 90)
        base_logit = (
            -1.6
            + min(line_count, 900) / 250
            + 0.9 * (demographics["age_desc"] == "a")
            + spend / 200
        )
        flags = [0, 0, 0, 0]
        for week in range(641, 705, 7):
            purchase_prob = 1 / (
                1 + math.exp(-(base_logit + 0.4 * flags[0] + 0.8 * flags[1]))
            )
            flags = [int(rng.random() < purchase_prob), *flags[:3]]
            row = {
                "household_key": household,
                "line_count": line_count,
                "week_of": week,
                **dict(zip(FLAGS, flags)),
                **demographics,
                "avg_basket_discount": -(household % 13) / 4,
                "avg_basket_spend": spend,
            }
            n_copies = (
                20
                if household == HOT_HOUSEHOLD
                else rng.choices([0, 1, 2], [4, 92, 4])[0]
            )
            key_columns = ("household_key", "week_of")
            rows += [
                _inject_nulls(rng, row, 0.01, key_columns) for _ in range(n_copies)
            ]
            if rng.random() < 0.02 and line_count < 60_000:
                rows.append(row | {"egg_week0": 1 - flags[0]})
    rows = [{"row_id": 2 * index - 50, **row} for index, row in enumerate(rows)]
    rng.shuffle(rows)
    return rows


def _generate_order_history(rng: random.Random) -> dict[str, list[dict]]:
    start = datetime(1969, 6, 1)
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": int(rng.triangular(0, 15, 0)),
            "o_orderdate": start + timedelta(hours=rng.randrange(24 * 520)),
        }
        for key in range(600)
    ]
    line_items = [
        {
            "l_orderkey": rng.randrange(620),
            "l_partkey": rng.choice([0, None, rng.randrange(25)]),
        }
        for _ in range(1500)
    ]
    part_types = ["PROMO", "promo", "PROMO ", "SMALL", None]
    return {
        "orders": [
            _inject_nulls(rng, order, 0.03, ("o_orderkey",)) for order in orders
        ],
        "lineitem": line_items,
        "part": [
            {"p_partkey": key, "p_type": part_types[key % len(part_types)]}
            for key in range(20)
        ],
    }


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    formulas = {
        "final": " egg_week0 ~ egg_week2 +\r\n\tline_count + egg_week2 + avg_basket_spend\n",
        "Final": "EGG_WEEK0 ~ EGG_WEEK1",
        "overlap": "egg_week0~factor( hh_comp_desc )+factor(kid_category_desc)+egg_ week1",
        "bare factor": "egg_week0 ~ age_desc",
        "numeric factor": "egg_week0 ~ factor(egg_week1)",
        "cut off": "egg_week0 ~ egg_week1 +",
        "no terms": "egg_week0 ~",
        "empty": "",
        "lost": None,
    }
    models = {
        "final": {
            "intercept": -2.0,
            "egg_week1": 2.0,
            "egg_week3": 0.7,
            "line_count": 0.004,
        },
        "initial": {"intercept": -1.5, "egg_week1": 0.6, "avg_basket_spend": 0.01},
        "on the edge": {"intercept": -1.0, "egg_week1": 1.0, "egg_week2": 0.0},
        "extreme": {"intercept": 900.0, "line_count": -9.0},
        "Final": {"intercept": 0.3},
    }
    terms = ["egg_week1", "line_count", "avg_basket_spend", "unknown=1"]
    terms += [
        f"{name}={level}"
        for name in DEMOGRAPHICS
        for level in [*LEVELS[1:], "some", "none"]
    ]
    return {
        "model_formulas": [
            {"model_name": k, "formula_text": v} for k, v in formulas.items()
        ],
        "saved_models": [
            {"model_name": name, **weights} for name, weights in models.items()
        ],
        "demographic_weights": [
            {"term": t, "weight": rng.uniform(-0.02, 0.02)} for t in terms
        ],
    }
