"""Generate deliberately corrupted copies of the sample feeds for testing. All corruption is synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa

CORRUPTION_RATE = 0.15

NON_NULLABLE_COLUMNS = ("_loaded_at", "_source_file", "record_no")

# Load timestamps at snapshot times, in a daylight-saving gap, and within the last millisecond of a monthly run.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 5, 1),
    datetime(2023, 11, 1),
    datetime(2023, 3, 12, 2, 30),
    *(datetime(2023, 11, 30, 23, 59, 59, 999_000 + n) for n in range(3)),
]

EXTREME_VALUES = {
    "actual_duration_minutes": [
        "2147483647",
        "2147483648",
        "1e3",
        "-0.4",
        "NaN",
        "+7",
        "1.",
        "١٢",
        "12\t",
    ],
    "performed_at": [
        " 2023-03-12 02:30:00 ",
        "2023-1-1 00:00:00",
        "2023-06-01 24:00:00",
        "1000-01-01T00:00:00",
    ],
    "follow_up_timeframe_days": [0, -400, 30_000],
    pa.int32(): [0, -1, 7, 2**31 - 1, -(2**31)],
    pa.float64(): [0.0, -5.0, 0.7, 0.8, 55.5, 96.8, 100.4, 1e9],
    pa.bool_(): [True, False],
    pa.date32(): [
        date.min,
        date(1900, 1, 1),
        date(2023, 2, 1),
        date(2024, 2, 1),
        date(2024, 3, 2),
        date.max,
    ],
    pa.timestamp("us"): [
        datetime(1000, 1, 1),
        datetime(2024, 2, 1),
        datetime(9000, 1, 1),
        *EDGE_CASE_TIMESTAMPS,
    ],
    pa.decimal128(18, 2): [
        Decimal("0"),
        Decimal("-0.01"),
        Decimal("500"),
        Decimal("9999999999999999.99"),
    ],
}


def _generate_corrupt_value(rng: random.Random, field: pa.Field, common_values: list):
    """Randomly return a null, a value shared by many other rows, or an extreme value."""
    common_value = rng.choice(common_values)
    extremes = EXTREME_VALUES.get(field.name) or EXTREME_VALUES.get(field.type)
    if extremes is None:
        text = common_value or "x"
        extremes = [
            "",
            " ",
            "NA",
            "a|b||",
            "o'neil-ça va!  x",
            text.lower(),
            f" {text}  ",
            f"{text}\t",
            f"{text}\xa0",
        ]
    return rng.choice([None, common_value, rng.choice(extremes)])


def _corrupt_records(rng: random.Random, records: list[dict], fields) -> None:
    for field in fields:
        if pa.types.is_struct(field.type):
            _corrupt_records(
                rng,
                [record[field.name] for record in records if record[field.name]],
                field.type,
            )
        elif field.name not in NON_NULLABLE_COLUMNS:
            common_values = [record[field.name] for record in records[:15]]
            for record in rng.sample(records, int(CORRUPTION_RATE * len(records))):
                record[field.name] = _generate_corrupt_value(rng, field, common_values)


def corrupt_table(table: pa.Table, seed: int) -> pa.Table:
    """Corrupt, duplicate and shuffle rows. As in any feed, rows that tie on key and load order are exact duplicates."""
    rng = random.Random(seed)
    records = table.to_pylist()
    _corrupt_records(rng, records, table.schema)
    for record in rng.sample(records, len(records) // 4):
        record["_loaded_at"] = rng.choice(EDGE_CASE_TIMESTAMPS)

    key_columns = [
        table.schema.names[0],
        *([] if "record_no" in table.schema.names else ["_loaded_at", "_source_file"]),
    ]
    records = list(
        {
            tuple(record[column] for column in key_columns): record
            for record in records
        }.values()
    )
    records += rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return pa.Table.from_pylist(records, table.schema)
