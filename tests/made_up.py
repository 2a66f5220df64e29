"""Synthetic test extracts: handwritten samples and randomly generated edge cases."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.functions.dates import END_OF_TIME
from starloom.sources.schemas import (
    DATE,
    DOUBLE,
    EXTRACTS,
    FLAG,
    INPUTS,
    INT,
    ORDER_STAGING_SCHEMA,
    TEXT,
    TIME,
)

Rows = Sequence[Mapping[str, object]]

NOON = datetime(2017, 1, 1, 12)
_DEFAULT_VALUES = {
    TEXT: "x",
    INT: 1,
    DOUBLE: 1.0,
    TIME: NOON,
    DATE: NOON.date(),
    FLAG: True,
}

# Four orders with the same purchase timestamp, covering a split payment, two equal payments,
# a null delivery date and a product category with no translation.
MARKETPLACE = {
    "shop_orders": [
        {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_status": "delivered",
            "order_delivered_customer_date": ts,
        }
        for order_id, customer_id, ts in [
            ("split", "n", NOON),
            ("twins", "s", datetime(2017, 1, 9)),
            ("undated", "s", None),
            ("foreign", "s", NOON),
        ]
    ],
    "order_items": [
        {"order_id": "split", "product_id": "lamp"},
        {"order_id": "split", "product_id": "lamp", "order_item_id": 2},
        {"order_id": "twins", "product_id": "lamp"},
        {"order_id": "undated", "product_id": "lamp"},
        {"order_id": "foreign", "product_id": "untranslated"},
    ],
    "order_payments": [
        {"order_id": order_id, "payment_sequential": seq, "payment_value": value}
        for order_id, values in {
            "split": [10.0, 30.0],
            "twins": [25.0, 25.0],
            "undated": [7.0],
            "foreign": [9.0],
        }.items()
        for seq, value in enumerate(values, 1)
    ],
    "shop_customers": [
        {"customer_id": "n", "customer_unique_id": None, "customer_city": "north"},
        {"customer_id": "s", "customer_unique_id": "buyer", "customer_city": "south"},
    ],
    "sellers": [{"seller_id": "x"}, {"seller_id": "idle"}],
    "products": [
        {"product_id": "lamp"},
        {"product_id": "unsold"},
        {"product_id": "untranslated", "product_category_name": "other"},
    ],
    "category_translation": [{}],
    "marketing_leads": [{"mql_id": "won"}, {"mql_id": "won idle"}, {"mql_id": "open"}],
    "closed_deals": [
        {"mql_id": "won"},
        {"mql_id": "won"},
        {"mql_id": "won idle", "seller_id": "idle"},
        {"mql_id": "early"},
    ],
}

EDGE_CASE_TEXTS = (
    "",
    " ",
    "s\N{LATIN SMALL LETTER A WITH TILDE}o lume",
    "sa\N{COMBINING TILDE}o lume",
    "SAO LUME ",
    "sao lumo",
    'a "b", c\\',
    "two\nlines\r\n",
    "#hash",
    "\U0001f600",
    "\N{FULLWIDTH TILDE}",
    "null",
    "Unknown",
    "01037",
    "y" * 400,
)

_EDGE_CASE_AMOUNTS = (0.0, 0.1, 0.2, 0.3, 25.0, -4.35, 12345678.91)

# In America/Sao_Paulo, the first timestamp falls in a DST gap and the second in a DST overlap.
_EDGE_CASE_TIMESTAMPS = (
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(2017, 12, 1),
    datetime(2018, 1, 1),
    datetime(2017, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 2, 29, 0, 0, 0, 1),
)

# Deliberately malformed or unusual CSV fields, keyed by target column type.
_EDGE_CASE_FIELDS = {
    TEXT: (
        '""',
        "",
        '"a,""b""\nc"',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        "a,b",
        "z" * 101,
        "z" * 301,
        "\U0001f600" * 100,
    ),
    INT: (
        "",
        '""',
        "2.0",
        "2.5",
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "-2147483648",
        "+1",
        " 1",
        "1\n",
        "2.",
    ),
    DOUBLE: ("", '"1.5"', '"1,5"', "-3", "1e3", ".5", "NaN", "\u0663", "ten"),
    TIME: (
        "",
        '""',
        "2016-02-29",
        "2017-02-29",
        "0000-01-01",
        "2017-01-01 24:00:00",
        "2017-01-01 23:59:60",
        "2017-01-01T10:00:00",
        "2017-01-01 10:00:00.5",
        "2017-01-01 10:00:00.000001",
        "2017-01-01 10:00:00.1234567",
        "2017-01-01 10:00:00.",
        "2017-10-15 00:30:00",
        "01/02/2017",
    ),
}


def write_extracts(folder: Path, **tables: Rows) -> str:
    """Write all extracts as Parquet. Omitted tables are empty, and omitted columns get default values."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, extract in INPUTS.items():
        defaults = {
            field.name: _DEFAULT_VALUES.get(field.dataType) for field in extract.schema
        }
        rows = [defaults | dict(row) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(extract.schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_csv_record(**overrides: str) -> str:
    """Build an order CSV record from valid defaults and the given field overrides."""
    return ",".join(
        overrides.get(field.name, str(_DEFAULT_VALUES[field.dataType]))
        for field in ORDER_STAGING_SCHEMA
    )


def make_csv_lines(
    file_name: str, *records: str, header: str = ",".join(ORDER_STAGING_SCHEMA.names)
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line_text": text}
        for i, text in enumerate([header, *records], 1)
    ]


def write_csv_file(path: Path, *records: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line['line_text']}\r\n" for line in make_csv_lines(path.name, *records)
        ),
        newline="",
    )


def _make_edge_case_csv_lines() -> list[dict]:
    columns_by_type = {
        TEXT: ["customer_city", "order_id"],
        INT: ["order_item_id"],
        DOUBLE: ["payment_value"],
        TIME: ["order_approved_at"],
    }
    records = [
        make_csv_record(**{column: field})
        for data_type, fields in _EDGE_CASE_FIELDS.items()
        for column in columns_by_type[data_type]
        for field in fields
    ]
    records += [
        "",
        '"',
        make_csv_record() + ",",
        make_csv_record(order_approved_at="soon", price="much"),
    ]
    lines = (
        make_csv_lines("all.csv", *records)
        + make_csv_lines("bare.csv")
        + make_csv_lines("torn.csv", "1,2", header='a,"b')
    )
    lines += make_csv_lines(
        "narrow.csv", "1,,2.5,", '-7,"",3,x', "1,2", header='a,"b,c",d,'
    )
    lines += make_csv_lines(
        "_wide 100%+.csv",
        f"{2**63 - 1},{2**63},007",
        f"{-(2**63)},007,-0",
        header="fits,a,a",
    )
    for i, record in enumerate(records):
        lines += make_csv_lines(
            f"single_{i}.csv", make_csv_record(), record, make_csv_record()
        )
    return lines


def _make_edge_case_update_lines(
    tables: dict[str, Rows], rng: random.Random
) -> list[dict]:
    """Build lines for several update files that resend orders, unchanged or with nulled fields and dropped records."""

    def to_csv_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value[:100].replace('"', '""') + '"'
        return "" if value is None else str(value)

    def left_join(rows: Rows, table: str, key: str) -> Rows:
        return [
            right | left
            for left in rows
            for right in [r for r in tables[table] if r[key] == left.get(key)] or [{}]
        ]

    lines = []
    for i in range(5):
        rows = rng.sample(
            [order for order in tables["shop_orders"] if order["order_id"] != "o2"], 40
        )
        for table in ("order_items", "order_payments", "shop_customers", "sellers"):
            rows = left_join(rows, table, EXTRACTS[table].key[0])
        rows = [
            row | {rng.choice(ORDER_STAGING_SCHEMA.names + [""] * 200): None}
            for row in rows
            if rng.random() < 0.9
        ]
        records = [
            ",".join(
                to_csv_field(row.get(column)) for column in ORDER_STAGING_SCHEMA.names
            )
            for row in rows
        ]
        lines += make_csv_lines(
            f"update_{i}.csv", *rng.sample(records, len(records)), *["torn"] * (i == 4)
        )
    return lines


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate small extracts with nulls, ties, duplicates, orphaned foreign keys, unusual text and hot keys.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    cardinalities = {
        "order_id": 150,
        "customer_id": 90,
        "seller_id": 14,
        "product_id": 30,
        "mql_id": 50,
    }
    cardinalities |= {
        "customer_unique_id": 40,
        "product_category_name": 7,
        "sdr_id": 3,
        "sr_id": 3,
    }
    ids = {
        column: ["", *(f"{column[0]}{i}" for i in range(1, count))]
        for column, count in cardinalities.items()
    }

    def generate_value(column: str, data_type: object) -> object:
        if rng.random() < 0.06:
            return None
        if column in ids:
            return rng.choices(
                [rng.choice(ids[column]), ids[column][1], "Stray"], [60, 33, 7]
            )[0]
        if column == "order_status":
            return rng.choice(
                ["delivered"] * 9 + ["Delivered", "delivered ", "canceled"]
            )
        if column.endswith(("_state", "_zip_code_prefix", "_type")):
            return rng.choice(["", "01", "01 "])
        timestamp = datetime(2015, 11, 1) + timedelta(
            hours=rng.randrange(28000), microseconds=rng.choice([0, 250000])
        )
        return rng.choice(
            {
                TEXT: EDGE_CASE_TEXTS,
                INT: [0, 1, 2],
                DOUBLE: (
                    [1.0] * 12 + [0.0]
                    if column.startswith("product_")
                    else _EDGE_CASE_AMOUNTS
                ),
                TIME: [timestamp, timestamp, rng.choice(_EDGE_CASE_TIMESTAMPS)],
                DATE: [timestamp.date()] * 4
                + [
                    date(2016, 1, 1),
                    date(2017, 12, 31),
                    date(2017, 12, 31),
                    END_OF_TIME,
                ],
                FLAG: [True, False],
            }[data_type]
        )

    def make_order_line_keys(
        column: str, max_size: int, hot_key_size: int
    ) -> list[dict]:
        sizes = {
            order: rng.randint(0, max_size) for order in [*ids["order_id"], "Stray"]
        } | {ids["order_id"][2]: hot_key_size}
        return [
            {"order_id": order, column: i + 1}
            for order, size in sizes.items()
            for i in range(size)
        ]

    keys = {
        table: [{e.key[0]: key} for key in ids.get(e.key[0], ())]
        for table, e in EXTRACTS.items()
    }
    keys |= {
        "order_items": make_order_line_keys("order_item_id", 6, 200),
        "order_payments": make_order_line_keys("payment_sequential", 4, 12),
    }
    keys |= dict.fromkeys(
        ["product_changes", "customer_moves"],
        [{"change_seq": 7 * i + 1} for i in range(120)],
    )

    tables = {}
    for table, extract in EXTRACTS.items():
        rows = [
            {
                f.name: (
                    key[f.name] if f.name in key else generate_value(f.name, f.dataType)
                )
                for f in extract.schema
            }
            for key in keys[table]
        ]
        if table == "product_changes":
            rows += [row | {"change_seq": row["change_seq"] + 1} for row in rows[::4]]
        if table == "shop_orders":
            rows[4:8] = [rows[3] | {"order_id": row["order_id"]} for row in rows[4:8]]
        if extract.repeats:
            rows += rng.choices(rows, k=len(rows) // 8) + rows[3:4] * 5
        tables[table] = rng.sample(rows, len(rows))
    validity_dates = [
        None,
        END_OF_TIME,
        END_OF_TIME,
        *(date(2016, month, 1) for month in (1, 1, 2, 5, 6, 9)),
    ]
    tables["product_versions"] = [
        {
            "product_unique_id": 3 * i,
            "product_id": generate_value("product_id", TEXT),
            "product_category_name": rng.choice([None, "x", "x", "x", "X"]),
            "current_flag": rng.choice([*"NNNNNNYYy", "", None]),
            "rowstartdate": rng.choice(validity_dates),
            "rowenddate": rng.choice(validity_dates),
        }
        for i in rng.sample(range(400), 400)
    ]
    return tables | {
        "order_csv_lines": _make_edge_case_csv_lines(),
        "order_update_lines": _make_edge_case_update_lines(tables, rng),
    }
