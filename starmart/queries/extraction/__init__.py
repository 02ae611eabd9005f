"""Jobs that preview and profile the sources and their exports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import decimals_to_doubles, union_with_label
from starmart.operators.profiling import infer_types, malformed_values, typed_values
from starmart.plans.imports import load_typed
from starmart.plans.refresh import export_secondary
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.exports import WAREHOUSE_COLUMN_TYPES, normalize_export
from starmart.sources.extract import preview_table
from starmart.sources.stores import CsvFolder, ParquetFolder
from starmart.sources.systems import PrimarySource, SecondarySource


def preview_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten primary products with the lowest IDs to check that the source is readable."""
    source = PrimarySource.from_folder(spark, source_dir)
    return decimals_to_doubles(
        preview_table(source.store, source.table_names["Products"], 10, "product_id")
    )


def csv_round_trip(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the secondary customers through CSV. Only empty strings change, becoming null."""
    customers = SecondarySource.from_folder(spark, source_dir).stored("Customers")
    csv_store = CsvFolder(spark, out_dir or new_scratch_path(spark, "customers"))
    csv_store.write("Customers", customers)
    return csv_store.read("Customers", customers.schema)


def infer_export_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer types for the string columns of the line, order and product exports from all rows."""
    source = SecondarySource.from_folder(spark, source_dir)
    types = {
        source.table_names[name]: infer_types(source.stored(name))
        for name in WAREHOUSE_COLUMN_TYPES
    }
    return union_with_label(types, "table_name")


def load_exports_typed(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export lines, orders and products to CSV, load with inferred types and return all values."""
    base_dir = out_dir or new_scratch_path(spark, "exports")
    source = SecondarySource.from_folder(spark, source_dir)
    export_secondary(source, f"{base_dir}/exports", WAREHOUSE_COLUMN_TYPES)
    csv_store = CsvFolder(spark, f"{base_dir}/exports")
    target = ParquetFolder(spark, f"{base_dir}/typed")
    typed_tables = load_typed(csv_store, target, WAREHOUSE_COLUMN_TYPES)
    values_by_table = {
        source.table_names[name]: typed_values(df) for name, df in typed_tables.items()
    }
    return union_with_label(values_by_table, "table_name")


def malformed_export_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exported values the warehouse needs but cannot parse, to be fixed at the source."""
    source = SecondarySource.from_folder(spark, source_dir)
    malformed_by_table = {}
    for name, column_types in WAREHOUSE_COLUMN_TYPES.items():
        df = normalize_export(source.stored(name))
        malformed_by_table[source.table_names[name]] = malformed_values(
            df, df.columns[0], column_types
        )
    return union_with_label(malformed_by_table, "table_name")
