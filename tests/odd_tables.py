"""Generate small input tables covering the edge cases their schemas allow.

All data is synthetic, including the garbled text and malformed files. Values are drawn from small pools
so that nulls, duplicates and ties are common. IDs are not ordered by load date and may be zero or negative.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.model import DEFAULT_DATE, HEADER_TO_COLUMN

LOAD_DATES = [
    date(2009, 12, 1),
    date(2010, 1, 1),
    date(2010, 3, 28),
    date(2010, 7, 1),
    date(2011, 1, 1),
]
INVOICES = [None, "", " ", "C9", "c9", *map(str, range(40))]
STOCK_CODES = [
    None,
    "",
    "a",
    "A",
    "A ",
    "é",
    "e\u0301",
    "\uff21",
    "\U0001f375",
    "NA",
    *(f"P{n}" for n in range(6)),
]
DESCRIPTIONS = [
    None,
    "",
    "  ",
    "MUG",
    " MUG ",
    "mug",
    '7" FRAME, RED',
    "TWO\nLINES",
    "CAFÃ\x89",
    "\tTAB",
    "A\\",
    "x" * 3000,
]
CUSTOMERS = [None, "", "17", "17.0", " 17", "null", *(f"C{n}" for n in range(14))]
COUNTRIES = [None, "", "UK", "UK", "UK", "uk", "Éire"]
TIMES = [
    datetime(1989, 12, 31, 23, 59, 59),
    datetime(1999, 1, 1),
    datetime(1999, 12, 31, 23, 59),
    datetime(2000, 1, 1),
    datetime(2009, 12, 1),
    datetime(2009, 12, 1, 7, 45),
    datetime(2009, 12, 31, 23, 59, 59),
    datetime(2010, 1, 13, 9),
    datetime(2010, 3, 28, 1, 30),
    datetime(2010, 6, 1, 0, 0, 0, 1),
    datetime(2010, 10, 31, 1, 30),
    datetime(2025, 1, 1, 23, 59),
    datetime(2025, 1, 2),
]
PARSEABLE_DATES = [
    *(
        "12/1/2009 7:45",
        "12/01/2009 07:45:00",
        "2009-12-01 07:45",
        "2009-12-01T07:45:00",
        "\t12/1/2009 7:45\n",
    ),
    *(
        "12/1/2009",
        "2009-12-01",
        "13/1/2010 9:00",
        "1/13/2010 9:00",
        "3/28/2010 1:30",
        "2/2/2010",
        "29/2/2008",
    ),
    *(
        "1/1/1999",
        "1/1/2000",
        "2025-01-01 23:59",
        "2025-01-02",
        "0001-01-01",
        "1582-10-10",
        "12/31/9999 23:59:59",
    ),
]
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        "soon",
        "2/30/2010",
        "13/13/2009",
        "0000-01-01",
        "2009-1-1",
        "1/2/09",
        "1/1/2010 24:00",
    ),
    *(
        "1/1/2010 9:00:60",
        "1/1/2010  9:00",
        "2009-12-01T07:45Z",
        "\u00a01/1/2010",
        "١/١/٢٠١٠",
        "Dec 1, 2009",
    ),
]
NUMBERS = [
    "1",
    "2",
    "4.0",
    "4.00",
    " 4.0",
    "+6",
    ".5",
    "3.",
    "1e1",
    "25E-1",
    "-1",
    "-4",
    "\n-2.5",
]
BAD_NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "1e-999",
    "1e999",
    "inf",
    "NaN",
    "5d",
    "0x10",
    "1,200",
    "1_0",
    "£2",
    ".",
    "٣",
]


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    dates = _generate_dates(rng)
    customers = _generate_customers(rng)
    products = _generate_products(rng)
    bronze = _generate_bronze(rng)
    return {
        "invoice_files": _generate_files(rng, bronze),
        "bronze_lines": bronze,
        "silver_lines": _generate_silver(rng),
        "stored_dates": dates,
        "stored_customers": customers,
        "stored_products": products,
        "stored_facts": _generate_facts(rng, dates, customers, products),
    }


def _with_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-20, 5 * len(rows)), len(rows))
    return [
        (row_id * 10**9 if row_id % 7 == 0 else row_id, *row)
        for row_id, row in zip(ids, rows, strict=True)
    ]


def _generate_line(
    rng: Random, quantities: list, timestamps: list, prices: list
) -> tuple:
    pools = (
        LOAD_DATES,
        INVOICES,
        STOCK_CODES,
        DESCRIPTIONS,
        quantities,
        timestamps,
        prices,
        CUSTOMERS + 10 * ["C0"],
        COUNTRIES,
    )
    return tuple(map(rng.choice, pools))


def _with_near_duplicates(rng: Random, rows: list[tuple], count: int) -> list[tuple]:
    """Append ``count`` copies of existing rows in place, each differing from its source in at most one column."""
    for _ in range(count):
        duplicate = list(rng.choice(rows))
        column_index = rng.randrange(len(rows[0]))
        duplicate[column_index] = rng.choice(
            [duplicate[column_index], rng.choice(rows)[column_index]]
        )
        rows.append(tuple(duplicate))
    return rows


def _generate_bronze(rng: Random) -> list[tuple]:
    numbers = 6 * NUMBERS + BAD_NUMBERS
    timestamps = 4 * PARSEABLE_DATES + UNPARSEABLE_DATES
    lines = _with_near_duplicates(
        rng,
        [_generate_line(rng, numbers, timestamps, numbers) for _ in range(250)],
        350,
    )
    hot_key_lines = [
        (
            LOAD_DATES[1],
            "5",
            "A",
            None,
            "2",
            rng.choice(PARSEABLE_DATES[:5]),
            "1",
            "C0",
            None,
        )
        for _ in range(300)
    ]
    invalid_load = [
        (date(2012, 1, 1), "1", "A", "MUG", "1", "soon", "1", "C1", "UK")
    ] * 2
    return _with_ids(rng, lines + hot_key_lines + invalid_load)


def _generate_silver(rng: Random) -> list[tuple]:
    prices = [0.125, 0.5, 2.0, 2.0, 2.0, 2.55, 8.0, 8.5]
    lines = _with_near_duplicates(
        rng,
        [_generate_line(rng, [1.0, 2.0, 12.0], TIMES, prices) for _ in range(400)],
        200,
    )
    non_int32_lines = [
        (LOAD_DATES[-1], *_generate_line(rng, [quantity], TIMES, prices)[1:])
        for quantity in (2.5, 2.0**31, 2.0**31 - 0.5)
    ]
    single_line_load = [
        (date(2010, 2, 1), "77", "solo", None, 2.0**31 - 1, TIMES[4], 0.5, "new", None)
    ]
    return _with_ids(rng, lines + non_int32_lines + single_line_load)


def _generate_dates(rng: Random) -> list[tuple]:
    days = [
        date(2009, 1, 5) + timedelta(11 * step)
        for step in range(66)
        if not 10 < step < 18
    ]
    duplicate_days = [
        DEFAULT_DATE,
        DEFAULT_DATE,
        date(2009, 12, 1),
        date(2009, 12, 31),
        date(2010, 6, 1),
    ]
    return _with_ids(rng, [(day,) for day in days + duplicate_days])


def _generate_customers(rng: Random) -> list[tuple]:
    customer_ids = [*rng.sample(CUSTOMERS, 16), "C0", "C0", None, "idle", "idle"]
    return _with_ids(
        rng,
        [
            (customer_id, rng.choice([None, "Shop"]), rng.choice(COUNTRIES))
            for customer_id in customer_ids
        ],
    )


def _generate_products(rng: Random) -> list[tuple]:
    stock_codes = [*rng.sample(STOCK_CODES, 13), *rng.sample(STOCK_CODES, 5), "idle"]
    return _with_ids(
        rng,
        [
            (code, rng.choice(DESCRIPTIONS[:4]), rng.choice([None, 2.0, 8.0]))
            for code in stock_codes
        ],
    )


def _generate_facts(
    rng: Random, dates: list[tuple], customers: list[tuple], products: list[tuple]
) -> list[tuple]:
    def build_key_pool(
        dim_rows: list[tuple], *orphan_keys: int | None
    ) -> list[int | None]:
        return [
            *(row[0] for row in dim_rows),
            *orphan_keys,
            *(len(dim_rows) // 2 * [dim_rows[0][0]]),
        ]

    quantities = [-1, 0, 1, 1, 2, 6]
    prices = [0.0, 0.25, 2.0, 8.0]
    pools = (
        build_key_pool(dates, -99),
        build_key_pool(customers, None, -99),
        build_key_pool(products, None, -99),
        quantities,
        prices,
    )
    return _with_near_duplicates(
        rng, [tuple(map(rng.choice, pools)) for _ in range(300)], 100
    )


def _generate_files(rng: Random, bronze: list[tuple]) -> list[tuple]:
    files = []
    for file_index in range(40):
        encoding = rng.choice([None, "latin1", "utf-8", "utf-8"])
        content = _render_csv(
            rng, [line[2:] for line in rng.sample(bronze[:620], rng.randrange(1, 25))]
        )
        prefix = rng.choice(["", "\n", "\ufeff"]) if encoding == "utf-8" else ""
        files.append(
            (
                f"f{file_index % 30}.csv",
                encoding,
                (prefix + content).encode(encoding or "latin1", "replace"),
            )
        )
    header = ",".join(HEADER_TO_COLUMN).encode()
    line = b"\n1,A,MUG,1,1/1/2010,2,C1,UK"
    malformed_files = [
        ("utf-8", header + b"\n1,A,CAF\xc9"),
        ("UTF-8", header + line),
        ("", header + line),
        (None, b"\xef\xbb\xbf" + header + line),
        ("utf-8", b"\xef\xbb\xbf"),
        (None, b""),
        (None, b"\n\r\n"),
        (None, header),
        (None, header.lower() + line),
        (None, header + b"," + line),
        (None, header.replace(b"Price", b"Invoice") + line),
        (None, header + line + b","),
        (None, header + line + b'\n1,"A' + line),
        (None, b'"wrong and open'),
    ]
    files += [("broken.csv", *file) for file in malformed_files] + rng.sample(files, 6)
    files += [
        ("twice.csv", encoding, header + line) for encoding in (None, "latin1", "utf-8")
    ]
    header_only_load = (date(2012, 1, 1), "only.csv", None, header)
    return _with_ids(
        rng, [*((rng.choice(LOAD_DATES), *file) for file in files), header_only_load]
    )


def _render_csv(rng: Random, records: list[tuple]) -> str:
    def format_field(text: str | None) -> str:
        text = rng.choice(["", "NA", "#N/A", "null"]) if text is None else text
        needs_quotes = text.startswith('"') or any(char in text for char in ",\n\r")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    column_order = rng.sample(range(len(HEADER_TO_COLUMN)), len(HEADER_TO_COLUMN))
    lines = [
        ",".join(format_field(list(HEADER_TO_COLUMN)[index]) for index in column_order)
    ]
    for record in records:
        lines.append(
            ",".join(
                format_field(record[index])
                for index in column_order[: rng.choice([8] * 9 + [1, 7])]
            )
        )
        lines.extend([""] if rng.random() < 0.1 else [])
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])
