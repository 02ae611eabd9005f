"""The two source systems, each exposed as `OrderTables`.

Tables are loaded lazily, so a job reads only those it needs. Files added after first access are
picked up by `extracted`, which is called at the start of every refresh.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import cached_property, partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmart.functions.names import snake_case
from starmart.functions.text import full_name
from starmart.model import OrderTables
from starmart.operators.columns import (
    conform_to_schema,
    rename_columns,
    require_columns,
    select_existing,
)
from starmart.runtime.scratch import materialize
from starmart.runtime.threads import run_concurrently
from starmart.schemas import ORDER_LINES
from starmart.sources import exports
from starmart.sources.stores import ParquetFolder, TableStore

_MEMBER_TABLES = {
    "dim_customer": "Customers",
    "dim_product": "Products",
    "dim_employee": "Employees",
    "dim_shipper": "Shippers",
    "dim_category": "Categories",
}


class SourceSystem(OrderTables, ABC):
    """`OrderTables` backed by a table store.

    Args:
        table_names: Overrides for tables whose stored name differs from the name in `TABLES`.
    """

    TABLES: ClassVar[Mapping[str, object]]

    def __init__(self, store: TableStore, table_names: Mapping[str, str] | None = None):
        self.spark = store.spark
        self.store = store
        self.table_names = {table: table for table in self.TABLES} | dict(
            table_names or {}
        )
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read a folder that both systems share: `primary_order_details.parquet` and so on."""
        names = {table: f"{cls.name}_{snake_case(table)}" for table in cls.TABLES}
        return cls(ParquetFolder(spark, folder), names)

    @classmethod
    def discover(cls, store: TableStore) -> Self:
        """Find the tables in a store, whether as `Order Details` or `primary_order_details`."""
        stored_names = {snake_case(name): name for name in store.entries()}
        names = {
            table: stored_names[candidate]
            for table in cls.TABLES
            for candidate in (snake_case(table), f"{cls.name}_{snake_case(table)}")
            if candidate in stored_names
        }
        return cls(store, names)

    def stored(self, table: str) -> DataFrame:
        """Read the raw source table."""
        return self.store.read(self.table_names[table])

    def table(self, table: str) -> DataFrame:
        """Return the typed columns the warehouse needs. Fails if a required column is missing."""
        if table not in self._opened:
            self._opened[table] = self._needed_columns(table, self.stored(table))
        return self._opened[table]

    def extracted(self, *tables: str) -> Self:
        """Return a fresh snapshot with `tables` (all by default) loaded and validated.

        Database and CSV tables are materialized to scratch storage. A load scans each table several
        times, so this limits the load on the source and keeps the reads consistent.
        """
        snapshot = type(self)(self.store, self.table_names)

        def extract_table(table: str) -> None:
            df = snapshot.table(table)
            snapshot._opened[table] = df if self.store.columnar else materialize(df)

        run_concurrently(
            self.spark, (partial(extract_table, name) for name in tables or self.TABLES)
        )
        return snapshot.replace(**self._replaced)

    def extracted_for(self, dimensions: Collection[str]) -> Self:
        """Call `extracted`, skipping the source tables of dimensions not in `dimensions`."""
        unused = {
            table for name, table in _MEMBER_TABLES.items() if name not in dimensions
        }
        return self.extracted(*(table for table in self.TABLES if table not in unused))

    @abstractmethod
    def _needed_columns(self, table: str, df: DataFrame) -> DataFrame: ...


class PrimarySource(SourceSystem):
    """The relational system: seven typed tables, with column names like `OrderID` or `order_id`."""

    name = "primary"
    TABLES: ClassVar[Mapping[str, str]] = {
        "Order Details": ORDER_LINES.simpleString(),
        "Orders": "order_id bigint, order_date date, customer_id string, employee_id bigint,"
        " ship_via bigint",
        "Customers": "customer_id string, company_name string, contact_name string,"
        " country string, city string, region string",
        "Products": "product_id bigint, product_name string, supplier_id bigint,"
        " category_id bigint, unit_price decimal(14,4)",
        "Employees": "employee_id bigint, last_name string, first_name string, title string",
        "Shippers": "shipper_id bigint, company_name string, phone string",
        "Categories": "category_id bigint, category_name string",
    }

    def _needed_columns(self, table: str, df: DataFrame) -> DataFrame:
        renamed_df = rename_columns(df, {"region_name": "region"})
        return conform_to_schema(renamed_df, DataType.fromDDL(self.TABLES[table]))

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("Order Details")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("Orders").withColumnRenamed("ship_via", "shipper_id")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("Customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("Products").withColumnRenamed("unit_price", "list_price")

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("Employees")

    @cached_property
    def shippers(self) -> DataFrame:
        return self.table("Shippers").withColumnRenamed("company_name", "shipper_name")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("Categories")


class SecondarySource(SourceSystem):
    """The desktop system, read from string-only exports that may contain duplicate rows.

    Order lines and headers are deduplicated, and lines with a malformed measure are excluded. The
    system has no shipper or category tables, so those are derived from its orders and products.
    """

    name = "secondary"
    TABLES: ClassVar[Mapping[str, tuple[str, ...]]] = {
        "Order Details": ("id", "order_id", "product_id", *exports.MEASURE_TYPES),
        "Orders": ("order_id",),
        "Customers": (
            "id",
            "company",
            "first_name",
            "last_name",
            "country_region",
            "city",
            "state_province",
        ),
        "Products": ("id", "product_name", "list_price", "category"),
        "Employees": ("id", "last_name", "first_name", "job_title"),
    }
    OPTIONAL_ORDER_COLUMNS: ClassVar[Mapping[str, str]] = {
        "order_date": "date",
        "customer_id": "bigint",
        "employee_id": "bigint",
        "shipper_id": "bigint",
    }

    def _needed_columns(self, table: str, df: DataFrame) -> DataFrame:
        export_df = exports.normalize_export(df)
        require_columns(export_df, self.TABLES[table])
        if table == "Order Details":
            return exports.typed_lines(export_df)
        optional_cols = self.OPTIONAL_ORDER_COLUMNS if table == "Orders" else ()
        selected_df = select_existing(export_df, [*self.TABLES[table], *optional_cols])
        return exports.parse_columns(
            selected_df, exports.WAREHOUSE_COLUMN_TYPES.get(table, {})
        )

    @property
    def exported_lines(self) -> DataFrame:
        """All parsed order lines, including duplicates and rows flagged `is_rejected`."""
        return self.table("Order Details")

    @property
    def exported_orders(self) -> DataFrame:
        """All parsed order headers, including duplicates. Absent optional columns are not added."""
        orders_df = self.table("Orders")
        if "order_date" not in orders_df.columns:
            return orders_df
        return orders_df.withColumn("order_date", F.col("order_date").cast("date"))

    @property
    def rejects(self) -> DataFrame:
        return exports.rejected_lines(self.exported_lines)

    @cached_property
    def lines(self) -> DataFrame:
        deduplicated_df = self.exported_lines.dropDuplicates(["line_id"])
        return exports.accepted_lines(deduplicated_df).drop("line_id")

    @cached_property
    def orders(self) -> DataFrame:
        return self._orders_with_all_columns.dropDuplicates(["order_id"])

    @cached_property
    def _orders_with_all_columns(self) -> DataFrame:
        orders_df = self.exported_orders
        return orders_df.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in self.OPTIONAL_ORDER_COLUMNS.items()
                if name not in orders_df.columns
            }
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("Customers").select(
            F.col("id").alias("customer_id"),
            F.col("company").alias("company_name"),
            full_name(F.col("first_name"), F.col("last_name")).alias("contact_name"),
            F.col("country_region").alias("country"),
            "city",
            F.col("state_province").alias("region"),
        )

    @property
    def customers_with_full_contacts(self) -> DataFrame:
        """Customers for record matching. Partial contact names are ambiguous, so they are null."""
        return self.table("Customers").select(
            F.col("id").alias("customer_id"),
            F.col("company").alias("company_name"),
            F.concat("first_name", F.lit(" "), "last_name").alias("contact_name"),
            "city",
        )

    @cached_property
    def products(self) -> DataFrame:
        column_mapping = {"id": "product_id", "category": "category_name"}
        return self.table("Products").withColumnsRenamed(column_mapping)

    @cached_property
    def employees(self) -> DataFrame:
        column_mapping = {"id": "employee_id", "job_title": "title"}
        return self.table("Employees").withColumnsRenamed(column_mapping)

    @cached_property
    def shippers(self) -> DataFrame:
        return self._orders_with_all_columns.select("shipper_id").dropna().distinct()

    @cached_property
    def categories(self) -> DataFrame:
        return self.products.select("category_name").dropna().distinct()


def both_sources(
    spark: SparkSession, folder: str
) -> tuple[PrimarySource, SecondarySource]:
    """Return both source systems, backed by a shared folder of Parquet tables."""
    return PrimarySource.from_folder(spark, folder), SecondarySource.from_folder(
        spark, folder
    )
