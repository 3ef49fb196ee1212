"""Synthetic lending tables for tests, with a data quality issue in nearly every row."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recordflow.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HEADERS,
    LOAN_COLUMNS,
    LOAN_HEADERS,
)

MISSING = [None, "", "NaN", "NULL", "n/a", "-1.#IND"]
IDS = [
    *(
        "7",
        "007",
        "7.0",
        " 7 ",
        "+7",
        "7.5",
        "7.",
        "\t7",
        "7\n",
        "L-7",
        "-3",
        "-0.5",
        " ",
        "٧",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *("300000000000000001", "300000000000000002.0"),
]
TEXTS = [
    *(
        "Salt Roads",
        "salt  roads ",
        "SALT\xa0ROADS",
        "Salt Road",
        "Salt Toad",
        "Malt Toad",
    ),
    *(
        "Maps, Old and New",
        'The "Tin" Orchard',
        '"',
        '""',
        '"a",',
        "back\\",
        'slash\\"',
    ),
    *(
        "two\nlines",
        "cr\rlf\r\nend",
        "#1",
        "1984",
        " ",
        "\t",
        " NaN",
        "ДЮНА пески",
        "дюна пески",
    ),
    *(
        "owl 🦉 night",
        "owl 🦊 night",
        "owl ｚ night",
        "café society",
        "cafe\u0301 society",
    ),
    *(
        "long " * 900 + "a",
        "long " * 900 + "b",
        "long " * 450 + "x" + "long " * 450 + "b",
    ),
]
DATES = [
    *(
        "31/04/2024",
        "29/02/2023",
        "29/02/2024",
        "1/2/2024",
        "01/02/24",
        "2024-02-01",
        "5/3/2074",
    ),
    *(
        "01/01/0001",
        "01/01/0000",
        "10/10/1582",
        "31/12/9999",
        "01/02/2024 10:00",
        " ",
        '""',
    ),
    *("31/12/2021", "31/12/2024", "01/01/2025", "01/02/2024\n", "30/12/2011"),
]
PERIODS = [
    *(
        "2 weeks",
        " 10 Days ",
        "14 days",
        "1 month",
        "1 week 3 days",
        "two weeks",
        "2weeks",
    ),
    *(
        "-1 week",
        "0 days",
        "999999999 weeks",
        "1234567890 days",
        "2\xa0WEEKS",
        "1.5 weeks",
        "14",
    ),
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.2):
        return (
            self.choice(edge_cases + MISSING)
            if self.random() < edge_case_rate
            else default
        )

    def key(self, hot_key: str, num_keys: int):
        return (
            hot_key
            if self.random() < 1 / 3
            else self.mostly(str(self.randrange(num_keys)), IDS)
        )

    def loan(self, start_date: date, num_days: int) -> tuple:
        checkout_date = start_date + timedelta(self.randrange(num_days))
        return_date = checkout_date + timedelta(self.randrange(-4, 25))
        checkout_text = self.choice(['"{}"', '"{}"', "{}", '" {}\t"']).format(
            f"{checkout_date:%d/%m/%Y}"
        )
        return_text = self.choice(
            [f"{return_date:%d/%m/%Y}"] * 5 + [f"{return_date:%m/%d/%Y}", None, None]
        )
        return (
            self.key("0", 900),
            self.mostly(f"Volume {self.randrange(30) * 37}", TEXTS, 0.5),
            self.mostly(checkout_text, DATES),
            self.mostly(return_text, [*DATES, f'"{return_date:%d/%m/%Y}"']),
            self.mostly("2 weeks", PERIODS, 0.4),
            self.key("410", 70),
        )

    def customer(self) -> tuple:
        name = self.mostly(f"Reader {self.randrange(400)}", TEXTS, 0.3)
        return self.mostly(str(self.randrange(60)), IDS), name

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Build deliveries around a DST change, with tied or null export times, late rows and duplicates."""
        delays = [
            timedelta(0),
            timedelta(minutes=9),
            timedelta(hours=48),
            timedelta(hours=-3),
        ]
        delays += [timedelta(hours=48, microseconds=1), timedelta(days=9)]
        deliveries = []
        for row in rows:
            export_time = datetime(2025, 3, 1) + timedelta(
                minutes=30 * self.randrange(900)
            )
            reported_time = None if self.random() < 0.05 else export_time
            for _ in range(self.choice([1, 1, 1, 2])):
                deliveries.append(
                    (reported_time, export_time + self.choice(delays), *row)
                )
        self.shuffle(deliveries)
        return [(row_id - 5, *row) for row_id, row in enumerate(deliveries)]

    def file(self) -> tuple:
        kind = self.choice(["loans", "loans", "customers", None, "Customers"])
        header = list(CUSTOMER_HEADERS if kind == "customers" else LOAN_HEADERS)
        records = [
            self.customer() if kind == "customers" else self.loan(date(2024, 11, 1), 40)
            for _ in range(self.randrange(6))
        ]
        padded_header = [f"\xa0{name.upper()} " for name in header]
        header_variants = [
            header[::-1],
            header[1:],
            [*header, "Desk,\nNote", ""],
            [*header, padded_header[0]],
        ]
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n", "\n\n"]))
        writer.writerows(
            [self.choice([header, header, padded_header, *header_variants]), *records]
        )
        content = self.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue()
        malformed = [
            content[: self.randrange(len(content))],
            content[:-1],
            None,
            "",
            "\ufeff\r\n",
            '"Id',
        ]
        return kind, self.choice(malformed) if self.random() < 0.35 else content


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    gen = _EdgeCaseGenerator(seed)

    def write_table(
        name: str, fields: list[tuple[str, pa.DataType]], rows: list[tuple]
    ) -> None:
        columns = [
            pa.array(values, dtype) for values, (_, dtype) in zip(zip(*rows), fields)
        ]
        pq.write_table(
            pa.table(columns, schema=pa.schema(fields)), folder / f"{name}.parquet"
        )

    long_type = pa.int64()
    string_type = pa.string()
    timestamp_type = pa.timestamp("us")
    loan_fields = [(name, string_type) for name in LOAN_COLUMNS]
    customer_fields = [(name, string_type) for name in CUSTOMER_COLUMNS]
    delivery_fields = [
        ("row_id", long_type),
        ("exported_at", timestamp_type),
        ("received_at", timestamp_type),
    ]

    loans = [gen.loan(date(2023, 11, 1), 400) for _ in range(2600)]
    duplicates = gen.choices(loans[:80], k=200)
    rekeyed_duplicates = [
        (gen.key("0", 900), *row[1:]) for row in gen.sample(loans, 100)
    ]
    write_table(
        "loans_raw",
        loan_fields,
        loans + duplicates + rekeyed_duplicates + [(None,) * 6, ("NaN",) * 6],
    )
    customers = [gen.customer() for _ in range(90)] + [
        ("410", "Schools"),
        ("410.0", "Schools "),
    ]
    write_table(
        "customers_raw",
        customer_fields,
        customers + customers[:5] + [("5000", "Never Came")],
    )
    new_loans = [gen.loan(date(2025, 2, 10), 30) for _ in range(900)] + loans[:60]
    write_table(
        "loan_deliveries", delivery_fields + loan_fields, gen.delivered(new_loans)
    )
    customer_updates = [gen.customer() for _ in range(80)] + [
        ("65", None),
        ("66", "Late Comer"),
    ]
    customer_updates += [
        ("410", gen.choice(["Schools", "Academies"])) for _ in range(400)
    ]
    write_table(
        "customer_deliveries",
        delivery_fields + customer_fields,
        gen.delivered(customer_updates),
    )

    files = [gen.file() for _ in range(150)]
    write_table(
        "extract_files",
        [
            ("file_id", long_type),
            ("file_path", string_type),
            ("file_kind", string_type),
            ("received_at", timestamp_type),
            ("file_text", string_type),
        ],
        [
            (
                n,
                f"in/{n}/prêts (%s).csv",
                kind,
                datetime(2025, 1, gen.randint(1, 9)),
                content,
            )
            for n, (kind, content) in enumerate(files + files[:30], start=-3)
        ],
    )

    def sample_timestamp() -> datetime | None:
        return gen.choice([None, *(datetime(1995, 1, 1, hour) for hour in range(4))])

    orders = [(key, sample_timestamp()) for key in range(9)]
    write_table(
        "orders", [("o_orderkey", long_type), ("o_orderdate", timestamp_type)], orders
    )
    write_table(
        "lineitem",
        [
            ("l_orderkey", long_type),
            ("l_linenumber", pa.int32()),
            ("l_shipdate", timestamp_type),
        ],
        [
            (gen.randrange(12), gen.choice([None, 1, 2, 3]), sample_timestamp())
            for _ in range(80)
        ],
    )
