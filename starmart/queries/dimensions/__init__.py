"""Jobs that build standalone dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import decimals_to_doubles, union_with_label
from starmart.operators.dimensions import (
    build_dimension,
    build_dimensions,
    unified_dimensions,
)
from starmart.sources.systems import PrimarySource, both_sources


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all primary customers, with surrogate keys 1..N in ID order."""
    return build_dimension(PrimarySource.from_folder(spark, source_dir), "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all primary products with list price, category ID and surrogate keys 1..N by ID."""
    return decimals_to_doubles(
        build_dimension(PrimarySource.from_folder(spark, source_dir), "dim_product")
    )


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct order dates of the primary source, with surrogate keys 1..N."""
    return build_dimension(PrimarySource.from_folder(spark, source_dir), "dim_time")


def dim_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the employee, shipper and category dimensions into one lookup table."""
    name_columns = {
        "employee": "last_name",
        "shipper": "shipper_name",
        "category": "category_name",
    }
    source = PrimarySource.from_folder(spark, source_dir)
    dimensions = build_dimensions(source, [f"dim_{entity}" for entity in name_columns])
    members = {
        entity: dimensions[f"dim_{entity}"].withColumnsRenamed(
            {
                f"{entity}_id": "member_id",
                f"{entity}_key": "member_key",
                name_column: "member_name",
            }
        )
        for entity, name_column in name_columns.items()
    }
    return union_with_label(members, "dimension").select(
        "dimension",
        "member_id",
        "member_key",
        "member_name",
        "first_name",
        "title",
        "phone",
    )


def unified_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union both sources' customers in a common schema, primary first, without merging any."""
    dimensions = unified_dimensions(both_sources(spark, source_dir), ["dim_customer"])
    return dimensions["dim_customer"]


def unified_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union both sources' products in a common schema, matching categories by name."""
    dimensions = unified_dimensions(both_sources(spark, source_dir), ["dim_product"])
    return decimals_to_doubles(dimensions["dim_product"])
