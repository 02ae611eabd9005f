"""Column types and table schemas of the warehouse.

Monetary values are always decimals, so sums do not depend on partitioning, equal revenues compare
equal, and a return offsets its sale to exactly zero.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(14, 4)
AMOUNT = DecimalType(10, 2)
RATE = DecimalType(5, 4)
LINE_TOTAL = DecimalType(32, 10)
REVENUE = DecimalType(38, 10)

_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _with_source(schema: StructType, position: int = 1) -> StructType:
    fields = schema.fields
    return StructType(
        [*fields[:position], StructField("source", _TEXT), *fields[position:]]
    )


ORDER_LINES = _build_schema(
    order_id=_LONG, product_id=_LONG, unit_price=MONEY, quantity=AMOUNT, discount=RATE
)

DIM_CUSTOMER = _build_schema(
    customer_key=_LONG,
    customer_id=_TEXT,
    company_name=_TEXT,
    contact_name=_TEXT,
    country=_TEXT,
    city=_TEXT,
    region=_TEXT,
)
DIM_PRODUCT = _build_schema(
    product_key=_LONG,
    product_id=_LONG,
    product_name=_TEXT,
    supplier_id=_LONG,
    category_id=_LONG,
    list_price=MONEY,
)
DIM_EMPLOYEE = _build_schema(
    employee_key=_LONG,
    employee_id=_LONG,
    last_name=_TEXT,
    first_name=_TEXT,
    title=_TEXT,
)
DIM_SHIPPER = _build_schema(
    shipper_key=_LONG, shipper_id=_LONG, shipper_name=_TEXT, phone=_TEXT
)
DIM_CATEGORY = _build_schema(category_key=_LONG, category_id=_LONG, category_name=_TEXT)
DIM_TIME = _build_schema(time_key=_LONG, date=_DATE, year=_INT, month=_INT, day=_INT)
FACT_ORDER = _build_schema(
    order_id=_LONG,
    order_date=_DATE,
    time_key=_LONG,
    customer_key=_LONG,
    product_key=_LONG,
    employee_key=_LONG,
    shipper_key=_LONG,
    quantity=AMOUNT,
    unit_price=MONEY,
    discount=RATE,
    line_total=LINE_TOTAL,
)

UNIFIED_DIM_PRODUCT = _build_schema(
    product_key=_LONG,
    source=_TEXT,
    product_id=_LONG,
    product_name=_TEXT,
    list_price=MONEY,
    category_key=_LONG,
    category_name=_TEXT,
)
UNIFIED_DIM_CATEGORY = _build_schema(category_key=_LONG, category_name=_TEXT)
UNIFIED_FACT_ORDER = _with_source(FACT_ORDER, position=0)


@dataclass(frozen=True)
class StarLayout:
    """The seven table schemas and the table name suffix of a star schema variant."""

    suffix: str
    schemas: Mapping[str, StructType]

    def stored_name(self, table: str) -> str:
        return table + self.suffix


PRIMARY_STAR = StarLayout(
    suffix="",
    schemas={
        "dim_customer": DIM_CUSTOMER,
        "dim_product": DIM_PRODUCT,
        "dim_employee": DIM_EMPLOYEE,
        "dim_shipper": DIM_SHIPPER,
        "dim_category": DIM_CATEGORY,
        "dim_time": DIM_TIME,
        "fact_order": FACT_ORDER,
    },
)
UNIFIED_STAR = StarLayout(
    suffix="_unified",
    schemas={
        "dim_customer": _with_source(DIM_CUSTOMER),
        "dim_product": UNIFIED_DIM_PRODUCT,
        "dim_employee": _with_source(DIM_EMPLOYEE),
        "dim_shipper": _with_source(DIM_SHIPPER),
        "dim_category": UNIFIED_DIM_CATEGORY,
        "dim_time": DIM_TIME,
        "fact_order": UNIFIED_FACT_ORDER,
    },
)
