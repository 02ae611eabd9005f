"""Small source tables for tests. All names and corrupted values are synthetic."""

import datetime
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "id": pa.int64(),
    "money": pa.decimal128(14, 4),
    "amount": pa.decimal128(10, 2),
    "rate": pa.decimal128(5, 4),
    "time": pa.timestamp("us"),
    "": pa.string(),
}
_PERSON_COLUMNS = (
    "id:id company last_name first_name email_address job_title business_phone home_phone"
    " mobile_phone fax_number address city state_province zip_postal_code country_region web_page"
    " notes attachments"
)
LAYOUTS = {
    "primary_order_details": "order_id:id product_id:id unit_price:money quantity:amount"
    " discount:rate",
    "primary_orders": "order_id:id customer_id employee_id:id ship_via:id order_date:time",
    "primary_customers": "customer_id company_name contact_name country city region_name",
    "primary_products": "product_id:id product_name supplier_id:id category_id:id unit_price:money",
    "primary_employees": "employee_id:id last_name first_name title",
    "primary_shippers": "shipper_id:id company_name phone",
    "primary_categories": "category_id:id category_name",
    "secondary_order_details": "id:id order_id:id product_id:id quantity unit_price discount"
    " status_id:id date_allocated purchase_order_id inventory_id",
    "secondary_orders": "order_id:id employee_id:id customer_id:id order_date shipped_date"
    " shipper_id ship_name ship_address ship_city ship_state_province ship_zip_postal_code"
    " ship_country_region shipping_fee taxes payment_type paid_date notes tax_rate tax_status"
    " status_id:id",
    "secondary_customers": _PERSON_COLUMNS,
    "secondary_employees": _PERSON_COLUMNS,
    "secondary_products": "id:id supplier_ids product_code product_name description standard_cost"
    " list_price reorder_level target_level quantity_per_unit discontinued"
    " minimum_reorder_quantity category attachments",
}

EDGE_CASE_TEXT = (
    None,
    "",
    " ",
    "NA",
    "None",
    "NaN",
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "café",
    "café",
    "\U00020bb7 far",
    "Ｚ wide",
    "Zeta",
    "zeta",
    "ZETA  ",
    "long " * 150,
)
_CATEGORIES = (
    "Hearth Breads",
    "Pickles, Jams",
    "Smokehouse",
    "Smokehouse",
    "Hot Brews",
    "Mill Goods",
    "",
    None,
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    " NaN ",
    "12,5",
    "$14.0",
    "1e2",
    "+1",
    ".5",
    "5.",
    "1\n",
    "\t1",
    "٣",
    "99999999999999",
    "0.15000000596046448",
    "-0.00005",
    "0.12345",
    "9.99995",
    " 2 ",
)
_EDGE_CASE_TIMES = (
    None,
    "",
    "NaN",
    "2023-02-30",
    "17/04/2022",
    "2023-1-5",
    "2023-01-05T10:00:00",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00",
    " 2022-12-31 23:59:59 ",
    "2024-02-29",
)
_EDGE_CASE_INTEGERS = (
    None,
    "",
    "10.05",
    "own van",
    "2.",
    "-3.00",
    "007",
    " 1.0 ",
    "9223372036854775808",
)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all twelve source tables. Omitted tables are empty and omitted columns are null."""
    for name, layout in LAYOUTS.items():
        columns = (column.partition(":") for column in layout.split())
        schema = pa.schema(
            (column, _TYPES[type_name]) for column, _, type_name in columns
        )
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate both sources with nulls, orphan keys, duplicates, ties, returns and malformed text."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_value(common: Sequence, edge_cases: Sequence = (None,)):
        return choice(edge_cases if rng.random() < 0.15 else common)

    def sample_text(*columns: str) -> dict:
        return {column: choice(EDGE_CASE_TEXT) for column in columns}

    def sample_decimal(*values: str):
        return sample_value([Decimal(value) for value in values])

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    start = datetime.datetime(2021, 1, 1)
    timestamps = [
        start + datetime.timedelta(hours=rng.randrange(31_000)) for _ in range(150)
    ]
    timestamps += [
        datetime.datetime(2022, 12, 31, 23, 59, 59),
        datetime.datetime(2023, 1, 1),
    ]
    customer_ids = [
        "",
        "10",
        "9",
        "a",
        "Ｚ",
        "\U00020bb7",
        *(f"C{i}" for i in range(30)),
    ]
    product_ids = [-5, 0, 2**40, *range(1, 30)]
    product_names = (
        "Quorvane Amber Infusion",
        "Tesmiro Rye Crisp",
        "Mild Plum Relish",
        "Dark Oat Crisp",
    )
    cities = ("Aby", " aby", "A  by", "a by", "Beeholt", "", None)

    def make_person(person_id: int) -> dict:
        columns = (
            "company",
            "last_name",
            "first_name",
            "job_title",
            "country_region",
            "notes",
        )
        return {
            "id": person_id,
            "city": choice(cities),
            **sample_text(*columns, "state_province"),
        }

    orders = [
        {
            "order_id": order_id,
            "customer_id": sample_value(
                customer_ids[:-2], (None, "c1", "C1 ", "NOBODY")
            ),
            "employee_id": sample_value(range(1, 5), (None, 99)),
            "ship_via": sample_value((1, 2), (None, 99)),
            "order_date": sample_value(timestamps),
        }
        for order_id in range(300)
    ]
    orders.append({"order_id": 999, "order_date": datetime.datetime(2026, 1, 1)})
    lines = [
        {
            "order_id": sample_value(range(280), (-1, 500)),
            "product_id": sample_value(product_ids[:-2], (777,)),
            "unit_price": sample_decimal("10", "10", "0.1", "19.9999", "0"),
            "quantity": sample_decimal("1", "2", "-1", "-2", "0", "0.33"),
            "discount": sample_decimal("0", "0", "0", "0.15", "1", "1.5", "-0.1"),
        }
        for _ in range(900)
    ]
    exported_orders = [
        {
            "order_id": order_id,
            "customer_id": sample_value(range(12), (None, 99)),
            "employee_id": sample_value(range(1, 4), (None, 99)),
            "shipper_id": sample_value(("1.0", "2", "10.0"), _EDGE_CASE_INTEGERS),
            **{
                column: sample_value(
                    [*map(str, timestamps[::2]), "2019-05-05"], _EDGE_CASE_TIMES
                )
                for column in ("order_date", "shipped_date", "paid_date")
            },
            **{
                column: choice(_EDGE_CASE_NUMBERS)
                for column in ("shipping_fee", "taxes", "tax_rate")
            },
            **sample_text("notes", "ship_name"),
        }
        for order_id in range(120)
    ]
    exported_lines = [
        {
            "id": line_id,
            "order_id": sample_value(range(110), (500,)),
            "product_id": sample_value(range(1, 14), (None, 777)),
            "quantity": sample_value(("1.0", "2", "-1.0", "0.125"), _EDGE_CASE_NUMBERS),
            "unit_price": sample_value(("10.0", "19.99995"), _EDGE_CASE_NUMBERS),
            "discount": sample_value(("0.0", "0.1"), _EDGE_CASE_NUMBERS),
            "date_allocated": sample_value(("2023-01-05", "2023-01-05 10:00:00")),
            "inventory_id": sample_value(("7.0", "8")),
            "purchase_order_id": sample_value(("7.0", "1" + "0" * 400)),
        }
        for line_id in range(400)
    ]
    return {
        "primary_order_details": with_duplicates(lines),
        "primary_orders": orders,
        "primary_customers": [
            {
                "customer_id": customer_id,
                "city": choice(cities),
                "country": choice(EDGE_CASE_TEXT[:5]),
                **sample_text("company_name", "contact_name", "region_name"),
            }
            for customer_id in reversed(customer_ids)
        ],
        "primary_products": [
            {
                "product_id": product_id,
                "product_name": choice(
                    choice((product_names, EDGE_CASE_TEXT, EDGE_CASE_TEXT))
                ),
                "category_id": sample_value(range(len(_CATEGORIES)), (None, 99)),
                "unit_price": sample_decimal("10", "12.5"),
            }
            for product_id in product_ids
        ],
        "primary_employees": [
            {
                "employee_id": employee_id,
                **sample_text("last_name", "first_name", "title"),
            }
            for employee_id in (5, 3, 1, 2, 4)
        ],
        "primary_shippers": [
            {"shipper_id": i, **sample_text("company_name", "phone")} for i in (3, 1, 2)
        ],
        "primary_categories": [
            {"category_id": i, "category_name": name}
            for i, name in enumerate(_CATEGORIES)
        ],
        "secondary_order_details": with_duplicates(exported_lines),
        "secondary_orders": with_duplicates(exported_orders),
        "secondary_customers": [
            make_person(customer_id) for customer_id in range(14, -2, -1)
        ],
        "secondary_employees": [
            make_person(employee_id) for employee_id in (10, 2, 1, 3)
        ],
        "secondary_products": [
            {
                "id": product_id,
                "product_name": choice(choice((product_names, EDGE_CASE_TEXT))),
                "list_price": choice(("10.0", *_EDGE_CASE_NUMBERS)),
                "category": choice((*_CATEGORIES, "hot brews", "None")),
                "discontinued": choice(("True", " False", "")),
                **sample_text("description"),
            }
            for product_id in range(1, 16)
        ],
    }
