"""A small synthetic test archive with a high rate of every kind of source data quality issue."""

import random
from datetime import date, datetime, timedelta

EDGE_CASE_INTEGERS = [
    *(
        None,
        "",
        " ",
        "\t",
        "guest",
        "P-12",
        "12.0",
        "1e1",
        "1 2",
        "+",
        "٣",
        "\x013",
        "3\x7f",
    ),
    *(
        " 003",
        "+4",
        "-1",
        "\t2\r\n",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "3,49",
        "NaN",
        "Infinity",
        "2 pcs",
        "1d",
        "0x1p3",
        "1e999",
        ".",
        '"1"',
    ),
    *("0", "-0.0", " 2 ", "+1.5", "-.5", "3.", "1e2", "0.000001", "-250"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "2026-02-30",
        "31/04/2026",
        "07/03/26",
        "2026-03-07 09:05:00",
        "2026",
    ),
    *(
        "2026-03-07T24:00:00",
        "\t2026-03-07",
        " 2026-3-8 ",
        "2026-3-8T2:5:0",
        "3-7-2026",
    ),
    *(
        "1900-01-01",
        "0026-03-07",
        "2019-12-31",
        "2026-04-16",
        "2026-04-17",
        "9999-12-31",
    ),
]
DATE_FORMATS = ["%Y-%m-%d", "%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y-%m-%dT09:05:00"]
DAYS_BACK = [
    0,
    1,
    2,
    29,
    30,
    31,
    38,
    59,
    60,
    61,
    89,
    90,
    91,
    120,
    179,
    180,
    181,
    300,
    440,
]
MASTER_DELIVERY_TIMES = [
    datetime(2026, 3, 16, 18) - timedelta(hours=n) for n in (0, 5, 720, 1440)
]

BRAND_MAPPING = [
    *[
        ("nordvik", "nordvik foods"),
        ("nordvik foods", "fjell"),
        ("fjell", "Fjell Group"),
    ],
    *[
        ("pomme", "pomme"),
        ("ping", "pong"),
        ("pong", "ping"),
        ("pingo", "ping"),
        ("été", "sol"),
    ],
]
BRANDS = [
    *(
        "Nordvik",
        " NORDVIK ",
        "nordvik foods",
        "fjell",
        "pomme",
        "pingo",
        "pong",
        "ÉTÉ",
    ),
    *("nordvk", "pung", "x", "été🍋", "unheard of", "", " ", None),
]
TEXTS = [
    None,
    "",
    "  ",
    " Ada  Quill ",
    "\tBo\xa0",
    'a "b", c\\',
    "two\r\nlines\n",
    "李🍋",
    "NULL",
]
COORDINATES = [
    *[
        ("48.85", "2.35"),
        ("48.85", "2.35"),
        ("48.86", "2.35"),
        ("48.84", "2.35"),
        ("49.2", "2.3"),
    ],
    *[
        ("10", "179.99"),
        ("10", "-179.99"),
        ("89.99", "0"),
        ("89.99", "180"),
        ("0", "0"),
    ],
    *[("91", "2"), ("north", "2.35"), (None, None), (None, None)],
]
CLOCK_TIMES = [
    "08:00",
    "8:00",
    "20:00",
    "02:00",
    "00:00",
    "24:00",
    "24:01",
    "08h00",
    " 8:00",
    None,
]

SALES_HEADER = (
    "transaction_id,client_id,date,hour,minute,product_id,quantity,spend,store_id"
)
LANDING_TEXTS = [
    (
        "transactions",
        f"{SALES_HEADER}\n1,2,2026-04-10,9,5,3,2,-4.5,1\n1,2,10/4/2026,9,5,3,0,1,1",
    ),
    (
        "transactions",
        '\ufeff Quantity ,TRANSACTION_ID,note,quantity\r\n\r\n"2",7,"a,\r\nb",9\r\n',
    ),
    ("transactions", '\n\ntransaction_id,quantity\n8,1,9\n8\n \n""\n,\n8,1\n8,1\n'),
    ("transactions", f"{SALES_HEADER}\n"),
    ("transactions", ""),
    ("transactions", "\ufeff"),
    (
        "clients",
        'id,name,job,email\n1,New Name,,n@example.com\n901,"Q, R",,\n2,First,,\n2,Last,,',
    ),
    ("clients", 'account_id,id\n"",3\n77,4\n5,C-7\n1,2,3\n'),
    ("clients", "id\n5\n902\n"),
    (
        "stores",
        'id,latlng,type\n1,"45.76, 4.83", Hyper \n2,nowhere,\n903,"1,2,3",kiosk\n',
    ),
    ("stores", "longitude,id,latitude\n2.5,3,\n"),
    (
        "products",
        'id,ean,brand,description\n1,0012345678905,ÉTÉ,"say ""hi"",\n\nthen\\"\n',
    ),
    ("products", f'"ID",description\r\n904,"{"long, " * 5000}"\r\n2, \r\n'),
    ("returns", "id,reason\n1,none\n"),
]


def _generate_sales(rng: random.Random) -> list[dict]:
    def maybe_inject_edge_case(value: object, edge_cases: list) -> str | None:
        return str(value) if rng.random() < 0.9 else rng.choice(edge_cases)

    rows = []
    for _ in range(260):
        sale_date = date(2026, 4, 15) - timedelta(rng.choice(DAYS_BACK))
        delay = timedelta(
            hours=rng.choice([-30, 2, 3, 23, 26, 50, 900]), microseconds=7
        )
        dropped_at = datetime(sale_date.year, sale_date.month, sale_date.day) + delay
        transaction_id = rng.randrange(300)
        date_str = sale_date.strftime(rng.choice(DATE_FORMATS))
        client_id, store_id = (
            rng.choice([1, rng.randrange(40), rng.randrange(9)]) for _ in range(2)
        )
        for _ in range(rng.choice([1, 1, 2, 4, 9, 14])):
            quantity = rng.choice([1, 1, 2, 0.375, 1.005, -1])
            spend = (
                rng.choice([1, 1, 1, -1, 0]) * quantity * rng.choice([0.1, 3.49, 40])
            )
            product_id = rng.choice(
                [rng.randrange(4), rng.randrange(4), rng.randrange(25)]
            )
            rows.append(
                {
                    "transaction_id": maybe_inject_edge_case(
                        transaction_id, EDGE_CASE_INTEGERS
                    ),
                    "client_id": maybe_inject_edge_case(client_id, EDGE_CASE_INTEGERS),
                    "date": maybe_inject_edge_case(date_str, EDGE_CASE_DATES),
                    "hour": maybe_inject_edge_case(
                        rng.choice([0, 1, 2, 8, 19, 20, 23, 24]), EDGE_CASE_INTEGERS
                    ),
                    "minute": maybe_inject_edge_case(
                        rng.choice([0, 0, 30, 59, 60]), EDGE_CASE_INTEGERS
                    ),
                    "product_id": maybe_inject_edge_case(
                        product_id, EDGE_CASE_INTEGERS
                    ),
                    "quantity": maybe_inject_edge_case(quantity, EDGE_CASE_NUMBERS),
                    "spend": maybe_inject_edge_case(round(spend, 2), EDGE_CASE_NUMBERS),
                    "store_id": maybe_inject_edge_case(store_id, EDGE_CASE_INTEGERS),
                    "drop_id": int(dropped_at.strftime("%y%m%d")),
                    "dropped_at": dropped_at,
                }
            )
    rows += rng.sample(rows, 40)

    original_batch = [row for row in rows if row["drop_id"] == rows[0]["drop_id"]]
    blank_hour_batch = [
        {
            **original_batch[0],
            "hour": "" if original_batch[0]["hour"] is None else None,
        },
        *original_batch[1:],
    ]
    for drop_id, redelivered_batch in enumerate(
        [original_batch[::-1], original_batch, original_batch[1:], blank_hour_batch], 1
    ):
        rows += [
            {**row, "drop_id": drop_id, "dropped_at": datetime(2026, 6, 1)}
            for row in redelivered_batch
        ]
    return [*rows, {"drop_id": 9, "dropped_at": datetime(2026, 3, 8, 2, 30)}]


def _generate_master_records(
    rng: random.Random, n_ids: int, **column_values: list
) -> list[dict]:
    return [
        {
            "id": (
                str(rng.randrange(n_ids))
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_INTEGERS)
            ),
            **{column: rng.choice(values) for column, values in column_values.items()},
            "drop_id": (drop_id := rng.randrange(8)),
            "dropped_at": MASTER_DELIVERY_TIMES[drop_id % 4],
        }
        for _ in range(3 * n_ids)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for each table, keyed by table name."""
    rng = random.Random(seed)
    emails = [f"{name}@example.com" for name in "aAbBcdefghijklmnop"]
    clients = _generate_master_records(
        rng,
        36,
        name=TEXTS,
        job=TEXTS,
        email=[*emails, " a@example.com ", "none", "none", "", None],
        account_id=[*map(str, range(20)), *EDGE_CASE_INTEGERS],
    )
    stores = _generate_master_records(
        rng,
        34,
        latlng=["48.85,2.35", " 48.9 , 2.4,7", "(1,2)", "48.85", "0,0", "", None],
        opening=CLOCK_TIMES,
        closing=CLOCK_TIMES,
        type=[
            "express",
            " HYPER ",
            "hyper",
            "Super",
            "supermarket",
            "kiosk",
            "\tsuper",
            " ",
            None,
        ],
    )
    for store in stores:
        store["latitude"], store["longitude"] = rng.choice(COORDINATES)
    barcodes = [
        "0012345678905",
        "0012345678906",
        " 4006381333931",
        "4.00638E+12",
        "12345",
        "n/a",
    ]
    products = _generate_master_records(
        rng, 22, ean=[*barcodes, "", None], brand=BRANDS, description=TEXTS
    )
    return {
        "raw_transactions": _generate_sales(rng),
        "raw_clients": clients,
        "raw_stores": stores,
        "raw_products": products,
        "brand_mapping": BRAND_MAPPING,
        "landing_files": [
            (drop_id, entity, "drop.csv", datetime(2026, 4, 16, drop_id % 3), text)
            for drop_id, (entity, text) in enumerate(LANDING_TEXTS, -1)
        ],
    }
