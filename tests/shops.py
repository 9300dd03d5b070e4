"""Synthetic shop datasets: a tiny one with known warehouse output and a randomized dirty one."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from starmart.schemas import EXPORT_COLUMNS, MEASUREMENTS


def _make_rows(columns: str, *values, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def tiny_shop() -> dict[str, list[dict]]:
    """Return the source rows of a six-order dataset.

    o1 has two products, one bought twice at different prices, and payments out of sequence. o2 is
    the same customer at a new address, canceled, with two reviews. o3 is unpaid. o4 has no items.
    o5's product has no category. o6 has no review.
    """
    money = Decimal
    return {
        "customers": _make_rows(
            "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
            ("c1", "u1", 1046, "sao paulo", "SP"),
            ("c2", "u1", 20000, "rio de janeiro", "RJ"),
            ("c3", "u2", 30000, "belo horizonte", "MG"),
            ("c4", "u3", 40000, "salvador", "BA"),
            ("c5", "u4", 50000, "recife", "PE"),
            ("c6", "u5", 60000, "fortaleza", "CE"),
        ),
        "orders": _make_rows(
            "order_id customer_id order_status order_purchase_timestamp",
            ("o1", "c1", "delivered", datetime(2018, 1, 5, 10, 15)),
            ("o2", "c2", "canceled", datetime(2018, 1, 20, 23)),
            ("o3", "c3", "delivered", datetime(2018, 2, 1, 8)),
            ("o4", "c4", "unavailable", datetime(2018, 2, 2, 9)),
            ("o5", "c5", "shipped", datetime(2018, 2, 3, 10)),
            ("o6", "c6", None, datetime(2018, 2, 4, 11)),
        ),
        "order_items": _make_rows(
            "order_id order_item_id product_id price freight_value",
            ("o1", 1, "p1", money("10.00"), money("1.00")),
            ("o1", 2, "p1", money("12.00"), money("2.00")),
            ("o1", 3, "p2", money("30.00"), money("5.00")),
            ("o2", 1, "p1", money("10.00"), money("1.50")),
            ("o3", 1, "p2", money("30.00"), money("4.00")),
            ("o5", 1, "p3", money("7.00"), money("1.00")),
            ("o6", 1, "p1", money("10.00"), money("2.00")),
        ),
        "payments": _make_rows(
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("o1", 3, "voucher", 2, money("10.00")),
            ("o1", 1, "credit_card", 3, money("45.00")),
            ("o1", 2, "voucher", 1, money("5.00")),
            ("o2", 1, "boleto", 1, money("11.50")),
            ("o4", 1, "credit_card", 2, money("20.00")),
            ("o5", 1, "boleto", 1, money("8.00")),
            ("o6", 1, "credit_card", 1, money("12.00")),
        ),
        "products": _make_rows(
            "product_id product_category_name product_weight_g",
            ("p1", "books", 300),
            ("p2", "toys", None),
            ("p3", None, 500),
            **dict.fromkeys(MEASUREMENTS, 1),
        ),
        "reviews": _make_rows(
            "review_id order_id review_score review_comment_message",
            ("r1", "o1", 5, 'ótimo, chegou\n"antes" do prazo'),
            ("r2", "o2", 1, None),
            ("r3", "o2", 3, None),
            ("r4", "o3", 4, None),
            ("r5", "o4", 2, None),
            ("r5", "o5", 2, None),
        ),
    }


TINY_WAREHOUSE = {
    "dim_customers": [
        "u1,1046,sao paulo,SP",
        "u2,30000,belo horizonte,MG",
        "u3,40000,salvador,BA",
        "u4,50000,recife,PE",
        "u5,60000,fortaleza,CE",
    ],
    "dim_orders": [
        "c1,2018-01-05 10:15:00",
        "c2,2018-01-20 23:00:00",
        "c3,2018-02-01 08:00:00",
        "c4,2018-02-02 09:00:00",
        "c5,2018-02-03 10:00:00",
        "c6,2018-02-04 11:00:00",
    ],
    "dim_products": ["p1,books", "p2,toys"],
    "fato_payments": [
        "1,o1,u1,c1,p1,voucher,15.00,2,2",
        "2,o1,u1,c1,p2,voucher,15.00,2,2",
        "3,o1,u1,c1,p1,credit_card,45.00,3,1",
        "4,o1,u1,c1,p2,credit_card,45.00,3,1",
        "5,o2,u1,c2,p1,boleto,11.50,1,1",
        "6,o6,u5,c6,p1,credit_card,12.00,1,1",
    ],
    "fato_sales": [
        "1,o1,r1,c1,u1,p1,10.00,1.00,2,22.00,3.00,60.00,5",
        "2,o1,r1,c1,u1,p2,30.00,5.00,1,30.00,5.00,60.00,5",
        "3,o2,r2,c2,u1,p1,10.00,1.50,1,10.00,1.50,11.50,1",
        "4,o2,r3,c2,u1,p1,10.00,1.50,1,10.00,1.50,11.50,3",
        "5,o3,r4,c3,u2,p2,30.00,4.00,1,30.00,4.00,0.00,4",
    ],
    "products_null": ["1,p2,toys", "2,p3,Desconhecido"],
    "sales_null": [
        "1,o4,r5,c4,u3,,,,,,,20.00,2,",
        "2,o5,r5,c5,u4,p3,7.00,1.00,7.00,1.00,1,8.00,2,",
        "3,o6,,c6,u5,p1,10.00,2.00,10.00,2.00,1,12.00,,books",
    ],
    "payments_null": [
        "1,o4,c4,u3,,2,credit_card,20.00,,1",
        "2,o5,c5,u4,p3,1,boleto,8.00,,1",
    ],
}


def format_rows(df) -> list[str]:
    """Format DataFrame rows as sorted, comma-separated strings, as in ``TINY_WAREHOUSE``."""
    return sorted(
        ",".join("" if v is None else str(v) for v in row) for row in df.collect()
    )


def write_csv_folder(folder: Path, shop: dict[str, list[dict]]) -> str:
    folder.mkdir()
    for source in EXPORT_COLUMNS:
        (folder / f"store_{source}_export.csv").write_bytes(
            as_csv(source, shop[source]).encode()
        )
    return str(folder)


def as_csv(
    source: str, rows: list[dict], columns: list[str] | None = None, **csv_options
) -> str:
    buffer = io.StringIO()
    fieldnames = columns or list(EXPORT_COLUMNS[source])
    writer = csv.DictWriter(buffer, fieldnames, extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def as_csv_files(bodies: list[tuple[str, str]]) -> list[dict]:
    """Build ``csv_files`` rows from (source, body) pairs, with widely spaced file IDs."""
    received_at = datetime(2024, 1, 1)
    return [
        {
            "file_id": (n - 2) * 10**15,
            "source_name": source,
            "received_at": received_at,
            "body": body,
        }
        for n, (source, body) in enumerate(bodies)
    ]


def dirty_shop(seed: int = 7) -> dict[str, list[dict]]:
    """Generate source rows with duplicate keys, skew (one hot value per key), nulls and extremes."""
    rng = random.Random(seed)

    def make_id_generator(prefix: str, count: int):
        # The last two sort differently by code point than by UTF-16 code unit.
        edge_cases = [
            "",
            f"{prefix}1 ",
            f"{prefix.upper()}1",
            prefix * 34,
            "a|b",
            "\uff5e",
            "\U0001f600",
        ]
        pool = [f"{prefix}{n}" for n in range(count)] + edge_cases
        return lambda: pool[0] if rng.random() < 0.06 else rng.choice(pool)

    def one_of(*values):
        return lambda: rng.choice(values)

    def generate_amount():
        extremes = [0, -500, 9_999_999_999]
        cents = rng.choice(extremes) if rng.random() < 0.1 else rng.randrange(900)
        return Decimal(cents).scaleb(-2)

    def generate_timestamp():
        # The first is in New York's DST gap, so a time zone conversion would merge it with the second.
        edge_cases = [datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3, 30)]
        edge_cases += [datetime(2023, 10, 1), datetime(2022, 10, 31, 23, 59)]
        timestamp = datetime(2023, 8, 1) + timedelta(hours=12 * rng.randrange(300))
        return rng.choice(edge_cases) if rng.random() < 0.2 else timestamp

    order_id_gen = make_id_generator("o", 70)
    customer_id_gen = make_id_generator("c", 70)
    product_id_gen = make_id_generator("p", 25)
    timestamp_generators = {
        name: generate_timestamp for name in list(EXPORT_COLUMNS["orders"])[3:]
    }
    generators = {
        "customers": {
            "customer_id": customer_id_gen,
            "customer_unique_id": make_id_generator("u", 60),
            "customer_zip_code_prefix": one_of(1, 1, 2),
            "customer_city": one_of(
                "são", "sa\u0303o", "são", "\U0001f600" * 50, "x" * 51
            ),
            "customer_state": one_of("SP", "SP", "sp", "RJ", "", "ABCDEF"),
        },
        "orders": {
            "order_id": order_id_gen,
            "customer_id": customer_id_gen,
            "order_status": one_of(
                "delivered", "canceled", "Canceled", "shipped", "invoiced"
            ),
            **timestamp_generators,
        },
        "order_items": {
            "order_id": order_id_gen,
            "order_item_id": one_of(1, 2, 3),
            "product_id": product_id_gen,
            "seller_id": make_id_generator("s", 3),
            "shipping_limit_date": generate_timestamp,
            "price": generate_amount,
            "freight_value": generate_amount,
        },
        "payments": {
            "order_id": order_id_gen,
            "payment_sequential": one_of(1, 2, 3),
            "payment_type": one_of(
                "voucher", "voucher", "Voucher", "boleto", "t" * 34, "t" * 51
            ),
            "payment_installments": one_of(0, 1, 1, 1, 12, -(2**31)),
            "payment_value": generate_amount,
        },
        "products": {
            "product_id": product_id_gen,
            "product_category_name": one_of(
                "toys", "toys", "books", "Books", "", "k" * 51
            ),
            **dict.fromkeys(MEASUREMENTS, one_of(0, -3, 10, 40, 2**31 - 1)),
        },
        "reviews": {
            "review_id": make_id_generator("r", 400),
            "order_id": order_id_gen,
            "review_score": one_of(1, 2, 3, 4, 5, 5, 0, -(2**31)),
            "review_comment_title": one_of("", "ruim"),
            "review_comment_message": one_of(
                'veio "quebrado",\r\nnão gostei', "c:\\", "?!"
            ),
            "review_creation_date": generate_timestamp,
            "review_answer_timestamp": generate_timestamp,
        },
    }
    row_counts = {"order_items": 320, "products": 45, "payments": 150}

    shop = {}
    for source, columns in generators.items():
        records = [
            {
                name: None if rng.random() < 0.05 else generate()
                for name, generate in columns.items()
            }
            for _ in range(row_counts.get(source, 130))
        ]
        records += rng.sample(records, len(records) // 10)
        shop[source] = [
            row | {"row_pos": rng.randrange(-(2**63), 2**63)} for row in records
        ]
    shop["csv_files"] = as_csv_files(
        [
            (name, as_csv(name, shop[name][offset::2]))
            for offset in (0, 1)
            for name in generators
        ]
    )
    return shop
