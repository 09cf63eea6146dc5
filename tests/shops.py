"""Small retail test datasets. All names, addresses and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import SOURCE_SCHEMAS

Tables = dict[str, list[tuple]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "comma, inside",
    'a "quote"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    "null",
    "Ñandú",
    "N\u0303andu\u0301",
    "ÁRBOL alto",
    "\U0001f6d2 cart",
    "\uff5e wide",
    "long " * 500,
]

POS_LINE_CASES = [
    (None, "blank"),
    ("", "blank"),
    ("   ", "blank"),
    ("purchase_id,customer_id,product_id,purchase_date,quantity,unit_price", "header"),
    (" purchase_id ", "header"),
    ("\t", "bad_shape"),
    ("1;2;3;2025-01-01;1;2.50", "bad_shape"),
    ("1,2,3,2025-01-01,1", "bad_shape"),
    ("1,2,3,2025-01-01,1,2,50", "bad_shape"),
    ("," * 3000, "bad_shape"),
    (",,,,,", "bad_value"),
    ("-1,2,3,2025-01-01,1,2.50", "bad_value"),
    ("1,+2,3,2025-01-01,1,2.50", "bad_value"),
    ("1,2,1234567890123456789,2025-01-01,1,2.50", "bad_value"),
    ("1,2,٣,2025-01-01,1,2.50", "bad_value"),
    ("1,2,3,2025-02-29,1,2.50", "bad_value"),
    ("1,2,3,1899-12-31,1,2.50", "bad_value"),
    ("1,2,3,2025-1-1,1,2.50", "bad_value"),
    ("1,2,3,2025-01-01,two,2.50", "bad_value"),
    ("1,2,3,2025-01-01,1234567890,2.50", "bad_value"),
    ("1,2,3,2025-01-01,1,2.505", "bad_value"),
    ("1,2,3,2025-01-01,1,2.", "bad_value"),
    ("1,2,3,2025-01-01,1,2.50\n", "bad_value"),
    ("1,2,3,2024-02-29,1,2.5", "ok"),
    (" 001 , 9 ,9,1900-01-01,-3,-9999999999.99", "repeat"),
    ("2,,,,,", "ok"),
    ("999999999999999999, ,0,9999-12-31,-0,0", "ok"),
    ("2,,,,,", "repeat"),
]


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from tuples using the named source table's schema."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples using the named source table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_source_tables(output_dir: Path, tables: Tables) -> str:
    """Write all source tables as Parquet, using empty tables for any not provided."""
    output_dir.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_purchase_rows(
    interactions: list[tuple], purchase_date: date = date(2025, 1, 1)
) -> list[tuple]:
    """Build purchase rows from (customer, product) or (customer, product, quantity) tuples."""
    return [
        (
            purchase_id,
            customer,
            product,
            purchase_date,
            quantity[0] if quantity else 1,
            Decimal(1),
        )
        for purchase_id, (customer, product, *quantity) in enumerate(interactions)
    ]


def make_product_rows(product_ids) -> list[tuple]:
    """Build placeholder product rows for the given IDs."""
    return [
        (product, f"Item {product}", "Goods", Decimal(20)) for product in product_ids
    ]


def make_small_dataset() -> Tables:
    """Build a dataset of five customers and six products, small enough to verify by hand."""
    customers = [
        (1, "Ana", "Cali", 0),
        (2, "Luis", "Cali", 0),
        (3, "Ana", "Bogotá", 1),
        (4, "Marta", "Medellín", 0),
        (5, "Iván", "Bogotá", None),
    ]
    products = [
        (0, "Lamp", "Home", Decimal("49.99")),
        (1, "Ball", "Sport", Decimal("50.00")),
        (2, "Desk", "Home", Decimal("150.00")),
        (3, "Ball", "Toys", Decimal("149.99")),
        (4, "Atlas", "Books", Decimal("10.00")),
        (5, "Kite", "Toys", Decimal("20.00")),
    ]
    interactions = [
        (1, 0, 1),
        (1, 0, 4),
        (1, 1, 2),
        (2, 0, 1),
        (2, 1, 1),
        (2, 2, 1),
        (2, 3, 2),
    ]
    interactions += [(3, 4, 5), (4, 1, 1), (4, 3, 1)]
    days = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    return {
        "customers": [
            (i, name, None, city, date(2023, 1, 1)) for i, name, city, _ in customers
        ],
        "segment_labels": [(i, segment) for i, _, _, segment in customers],
        "products": products,
        "purchases": [
            (
                i + 1,
                customer,
                product,
                date(2024, 1, days[i]),
                quantity,
                products[product][3],
            )
            for i, (customer, product, quantity) in enumerate(interactions)
        ],
    }


def make_clustered_interactions(size: int = 50, seed: int = 1) -> list[tuple]:
    """Build (customer, product, quantity) tuples for four clusters of `size` customers.

    Each cluster buys five products exclusive to it, and every customer buys product 20.
    """
    rng = random.Random(seed)
    customers = range(4 * size)
    interactions = [
        (c, 5 * (c % 4) + item, rng.choice([4, 5]))
        for c in customers
        for item in range(5)
    ]
    return interactions + [(customer, 20, 1) for customer in customers]


def make_edge_case_dataset(seed: int = 7) -> Tables:
    """Build a dataset that covers data quality edge cases.

    Includes nulls in all nullable columns, duplicate rows, unknown, negative and 64-bit IDs,
    returns, edge-case strings, tied change timestamps, and one skewed customer who accounts
    for a third of the purchases and buys every product.
    """
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def random_date():
        return date(2025, 1, 1) + timedelta(days=rng.randrange(0, 100, 3))

    def random_timestamp():
        return datetime(2025, 3, 9, 2, 30, 5, 999_999) + timedelta(
            days=rng.randrange(3)
        )

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10 + 1)
        return rng.sample(rows, len(rows))

    skewed_customer_id = 2**62 + 1
    customer_ids = [0, -5, skewed_customer_id, 2**62 + 2, *range(10, 66)]
    product_ids = [0, -3, 2**53, 2**53 + 1, *range(2, 20)]
    buyer_ids = customer_ids[:-5] + [900, 901]
    sold_product_ids = product_ids[:-1] + [77]
    prices = [
        None,
        *map(Decimal, ["0", "9.99", "10", "49.99", "50", "150", "500", "1234.5", "-3"]),
    ]
    cities = [None, "", "Cali", "cali", "Cali ", "\uff5e", "\U0001f3d9"]

    def make_customer(customer_id):
        name = rng.choice(EDGE_CASE_TEXTS + [f"Person {customer_id}"] * 12)
        return (
            customer_id,
            name,
            maybe_null("x@example.com"),
            rng.choice(cities),
            maybe_null(random_date()),
        )

    def make_purchase(purchase_id):
        return (
            purchase_id,
            maybe_null(
                skewed_customer_id if rng.random() < 1 / 3 else rng.choice(buyer_ids)
            ),
            maybe_null(
                sold_product_ids[int(len(sold_product_ids) * rng.random() ** 2)]
            ),
            maybe_null(random_date()),
            maybe_null(rng.choice([1, 1, 2, 3, 5, 0, -1, 24])),
            rng.choice(prices),
        )

    all_product_purchases = [
        (2**40 + i, skewed_customer_id, p, random_date(), 1, Decimal(5))
        for i, p in enumerate(sold_product_ids)
    ]
    labelled_ids = customer_ids[:-2] + [900, 999]
    small_segments = {10: 7, 11: -1, 12: -1, customer_ids[-3]: 9}
    customers = [make_customer(customer_id) for customer_id in customer_ids]
    updates = [
        make_customer(rng.choice([*customer_ids[:12], 70, 71])) for _ in range(25)
    ] + customers[20:24]
    names = [name for _, name, *_ in customers] + ["Nobody", None]
    return {
        "customers": customers,
        "products": [
            (
                product,
                EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
                rng.choice(cities),
                prices[i % 10],
            )
            for i, product in enumerate(product_ids)
        ],
        "purchases": add_duplicates_and_shuffle(
            [make_purchase(i) for i in range(-2, 600)] + all_product_purchases
        ),
        "segment_labels": [
            (c, small_segments.get(c, maybe_null(c % 3))) for c in labelled_ids
        ],
        "purchase_feed": add_duplicates_and_shuffle(
            [
                (
                    i,
                    random_timestamp(),
                    rng.random() < 0.3,
                    *make_purchase(rng.randrange(520, 640)),
                )
                for i in range(150)
            ]
        ),
        "customer_updates": add_duplicates_and_shuffle(
            [(i, random_timestamp(), *update) for i, update in enumerate(updates)]
        ),
        "dashboard_requests": add_duplicates_and_shuffle(
            [
                (
                    i,
                    random_timestamp() - timedelta(days=i),
                    rng.choice(names),
                    maybe_null(i % 2 == 0),
                )
                for i in range(60)
            ]
        ),
        "purchase_dump": [
            (i, "till.csv", text) for i, (text, _) in enumerate(POS_LINE_CASES)
        ][::-1],
    }
