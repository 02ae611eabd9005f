"""Jobs that build, stage and load the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import facts
from starmart.operators.columns import decimals_to_doubles
from starmart.operators.dimensions import FACT_DIMENSIONS, build_dimensions
from starmart.operators.star_sales import star_summary
from starmart.plans import warehouse
from starmart.plans.refresh import export_secondary, run_etl, run_unified_etl
from starmart.runtime.scratch import new_scratch_path
from starmart.runtime.threads import run_concurrently
from starmart.schemas import FACT_ORDER
from starmart.sources.stores import CsvFolder, ParquetFolder
from starmart.sources.systems import PrimarySource, both_sources


def _primary_fact(source: PrimarySource) -> DataFrame:
    return facts.fact_order(source, build_dimensions(source, FACT_DIMENSIONS))


def build_star_schema(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the primary star schema as seven CSV tables and read back the fact table."""
    staging = CsvFolder(spark, out_dir or new_scratch_path(spark, "star"))
    return decimals_to_doubles(
        run_etl(PrimarySource.from_folder(spark, source_dir), staging).fact
    )


def load_warehouse(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the primary star schema as CSV, load it into typed tables and return control totals.

    The load runs twice, so the totals also show that it overwrites existing data.
    """
    base_dir = out_dir or new_scratch_path(spark, "warehouse")
    staging = CsvFolder(spark, f"{base_dir}/staging")
    target = ParquetFolder(spark, f"{base_dir}/warehouse")
    run_etl(PrimarySource.from_folder(spark, source_dir), staging)
    warehouse.copy_warehouse(staging, target)
    return decimals_to_doubles(
        warehouse.describe_warehouse(warehouse.copy_warehouse(staging, target))
    )


def run_full_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the primary source into the warehouse and return revenue grouped by all dimensions."""
    target = ParquetFolder(spark, out_dir or new_scratch_path(spark, "warehouse"))
    star = run_etl(PrimarySource.from_folder(spark, source_dir), target)
    group_by = ["year", "country", "category_name", "title", "shipper_name"]
    return decimals_to_doubles(star_summary(star, group_by))


def build_unified_star(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the unified star schema and the rejected lines, then read back the fact table."""
    target = ParquetFolder(spark, out_dir or new_scratch_path(spark, "unified"))
    return decimals_to_doubles(
        run_unified_etl(*both_sources(spark, source_dir), target).fact.drop("year")
    )


def run_unified_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the secondary source, load both and return revenue by source, year, country and category."""
    base_dir = out_dir or new_scratch_path(spark, "unified")
    target = ParquetFolder(spark, f"{base_dir}/warehouse")
    star = run_unified_etl(
        *both_sources(spark, source_dir), target, f"{base_dir}/exports"
    )
    return decimals_to_doubles(
        star_summary(star, ["source", "year", "country", "category_name"])
    )


def clean_fact(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the primary fact rows that have a date, customer, product and line total."""
    target = ParquetFolder(
        spark, out_dir or new_scratch_path(spark, "clean"), compact=True
    )
    fact = _primary_fact(PrimarySource.from_folder(spark, source_dir))
    target.write(
        "fact_order_clean", facts.clean_fact(fact, required=facts.REPORT_COLUMNS)
    )
    return decimals_to_doubles(target.read("fact_order_clean", FACT_ORDER))
