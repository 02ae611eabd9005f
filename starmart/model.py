"""Sales data models: a source system's order tables and the warehouse star schema."""

import copy
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from types import MappingProxyType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.threads import run_concurrently
from starmart.schemas import StarLayout


class OrderTables:
    """The tables of one source order system, typed and using the warehouse's column names.

    IDs are the source's natural keys. They are unique in every table except `lines`; any other
    value may be null, and any foreign key may reference a row that does not exist.

    Attributes:
        name: The value that identifies this system in the `source` column.
        lines: order_id, product_id, unit_price, quantity, discount.
        orders: order_id, order_date (date only), customer_id, employee_id, shipper_id.
        customers: customer_id, company_name, contact_name, country, city, region.
        products: product_id, product_name, list_price, and category_id or category_name.
        employees: employee_id, last_name, first_name, title.
        shippers: shipper_id, and shipper_name and phone where the system records them.
        categories: category_name, and category_id where the system has one.
    """

    spark: SparkSession
    name: str
    lines: DataFrame
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    employees: DataFrame
    shippers: DataFrame
    categories: DataFrame

    _replaced: Mapping[str, DataFrame] = MappingProxyType({})

    def open(self, *tables: str) -> Self:
        """Open the named tables concurrently, since each runs a small job to infer its schema."""
        unopened = [table for table in dict.fromkeys(tables) if table not in vars(self)]
        run_concurrently(
            self.spark, (partial(getattr, self, table) for table in unopened)
        )
        return self

    def replace(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables replaced, such as `lines` for one micro-batch."""
        unknown = tables.keys() - OrderTables.__annotations__.keys()
        if unknown:
            raise TypeError(
                f"An order book has no table named {', '.join(sorted(unknown))}"
            )
        updated = copy.copy(self)
        vars(updated).update(tables, _replaced={**self._replaced, **tables})
        return updated


@dataclass(frozen=True)
class StarSchema:
    """An order-line fact table and up to six dimensions it references, keyed by table name."""

    layout: StarLayout
    dimensions: Mapping[str, DataFrame]
    fact: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dimensions, "fact_order": self.fact}
