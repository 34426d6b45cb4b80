"""Synthetic edge-case tables. Values are sampled from small pools, so nulls, ties and duplicates are common."""

import random
from datetime import date, timedelta

from tallyhouse.sources.feeds import FEEDS
from tests.support import records, utc

AMOUNTS = [
    None,
    "0",
    "0.01",
    "0.25",
    "-0.25",
    "3.00",
    "-3.00",
    "19.99",
    "20.00",
    "-7.75",
    "1249.75",
]
QUANTITIES = [None, -1, 0, 1, 1, 2, 3, 7]
EMAILS = [
    None,
    "",
    " ",
    "unknown",
    "Unknown",
    "A@x.test",
    " a@x.test",
    "É@x.test",
    "é@x.test",
] + [f"{letter}@x.test" for letter in "aaaaaaaaaaaaaaaaaaaabcdefghijklmnopqrstuvwxyz"]
TITLES = [
    None,
    "",
    " ",
    "Green Tea",
    "green tae ",
    "Gren Tea",
    "Crème Mug",
    "CREME MUG",
    "Mug",
    "M",
    "x" * 3000,
]
STATES = [None, "", "NY", " ny ", "New York", "ÑY", "ß", "NY\n", "CA"]
ISO_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01 10:00:00Z",
    ),
    *(
        "2025-03-01T10:00:00",
        "2025-03-01T10:00:00+25:00",
        "2025-03-01T10:00:00Z\n",
        "1969-12-31T23:59:59Z",
    ),
    *(
        "2025-12-31T20:00:00-08:00",
        "2024-01-01T00:30:00+01:00",
        "2024-02-29T00:00:00Z",
        "2024-02-29T00:00:00+00:00",
    ),
    *(
        f"{date(2024, 10, 28) + timedelta(days)}T{hour:02}:00:00Z"
        for days in (0, 1, 7, 35, 64)
        for hour in (0, 23)
    ),
    *(
        f"{date(2025, 3, 3) + timedelta(weeks=weeks)}T09:30:00-05:00"
        for weeks in (0, 1, 9, 20, 34, 35, 39)
    ),
]
US_DATES = [
    *(
        None,
        "",
        "TBD",
        "3/7/2025",
        "23/06/2025",
        "02/29/2025",
        " 03/07/2025",
        "01/01/1970",
        "02/29/2024",
    ),
    *(
        "10/28/2024",
        "10/29/2024",
        "11/04/2024",
        "03/09/2025",
        "10/27/2025",
        "11/03/2025",
        "12/31/2025",
        "06/01/2031",
    ),
]
LOAD_TIMESTAMPS = [
    utc(2025, 4, 22),
    utc(2025, 6, 3),
    utc(2025, 6, 30, 23, 59, 59),
    utc(2025, 7, 1),
    utc(2025, 11, 3),
    utc(2025, 12, 1),
]
AMOUNT_KINDS = [
    None,
    "Principal",
    "Principal",
    "Tax",
    "Shipping",
    "Commission",
    "commission",
    "FBAPerUnitFulfillmentFee",
]

PRODUCTS = records(
    "product_id product_name category shopify_sku amazon_sku tiktok_sku base_price_usd",
    ("P2", "Green Tea", "Teas", "a", "a", "a", "20.00"),
    ("P10", "Green Tea", "Teas", "a", "b", "b", "19.99"),
    ("P3", "Crème Mug", None, "b", "b", None, None),
    ("P4", None, "Mugs", "c", "", "c", "0"),
    ("P5", " Mug", "Mugs", "", "c", "C", "3.00"),
    ("P6", "Jug", "mugs", "d", "d", "d", "9.50"),
    ("P7", "Kettle", "Teas", "e", "e", "e", "41.00"),
    ("P8", "Never Sold", "Other", "never", "never", "never", "5.00"),
)
SKUS = [
    None,
    "",
    " ",
    "a",
    "a",
    "a",
    "a",
    "a",
    "A",
    " b ",
    "b",
    "c",
    "c ",
    "d",
    "e",
    "retired",
]
RATES = records(
    "rate_date currency usd_rate",
    (date(2024, 3, 1), "CAD", "0.735"),
    (date(2024, 10, 29), "CAD", "0.720001"),
    (date(2025, 10, 24), "CAD", "0.5"),
    (date(2025, 3, 9), "GBP", "1.3"),
)


def _ids(count):
    """Return a skewed pool of order IDs shared across channels, with one hot key making up a third of it."""
    return ["hot"] * (count // 2) + [f"o{i}" for i in range(count)]


VALUE_POOLS = {
    **dict.fromkeys(("order_name", "amazon_order_id", "order_id"), _ids(120)),
    **dict.fromkeys(("paid_at", "purchase_date"), ISO_TIMESTAMPS),
    **dict.fromkeys(("order_date", "adjustment_date"), US_DATES),
    **dict.fromkeys(("lineitem_sku", "sku", "sku_id"), SKUS),
    **dict.fromkeys(("lineitem_name", "product_name"), TITLES),
    **dict.fromkeys(("lineitem_quantity", "quantity"), QUANTITIES),
    **dict.fromkeys(("billing_province", "ship_state"), STATES),
    "email": EMAILS,
    "financial_status": [None, "voided", "Voided", "refunded", *["paid"] * 6],
    "order_status": [None, "Cancelled", "cancelled", "Pending", *["Shipped"] * 4],
    "currency": [None, "USD", "USD", "CAD", "CAD", "cad", "GBP", "MXN"],
    "discount_code": [None, None, "", " ", "none", "hi5", " HI5", "éte", "ÉTE"],
    "billing_name": [
        None,
        "",
        *(f"Buyer {i}" for i in range(400)),
        " buyer 1",
        "BUYER 2",
    ],
    "billing_zip": [None, "", "02134", "02134 ", "90210"],
    "settlement_id": [40_000_000_001, 40_000_000_002],
    "amount_description": AMOUNT_KINDS,
    "adjustment_id": ["j1", "j2", "j3"],
    "related_order_id": [None, "nobody", *_ids(30)],
    "adjustment_type": [None, "Refund", "Refund", "refund", "Correction"],
    "loaded_at": LOAD_TIMESTAMPS,
}
ROW_COUNTS = {
    "shopify_orders": 400,
    "amazon_orders": 350,
    "amazon_settlement": 500,
    "tiktok_orders": 250,
    "tiktok_adjustments": 60,
}


def generate_edge_case_rows(seed):
    """Generate rows for all tables except the file archives. Every fifth feed row is duplicated in a random load."""
    rng = random.Random(seed)
    tables = {"product_master": PRODUCTS, "fx_rates": RATES}
    for name, feed in FEEDS.items():
        pools = dict.fromkeys(feed.columns, [None, "", "x", "X", "ÿ"]) | VALUE_POOLS
        pools |= dict.fromkeys(feed.money_columns, AMOUNTS)
        if name == "amazon_settlement":
            pools["order_id"] = [None] * 10 + _ids(140)
        columns = [*feed.columns, "loaded_at"]
        rows = [
            {column: rng.choice(pools[column]) for column in columns}
            for _ in range(ROW_COUNTS[name])
        ]
        rows += [row | {"loaded_at": rng.choice(LOAD_TIMESTAMPS)} for row in rows[::5]]
        rng.shuffle(rows)
        tables[name] = rows
    return tables
