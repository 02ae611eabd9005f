"""Reports on source data quality issues and their impact."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.operators.columns import decimals_to_doubles, union_with_label
from starmart.sources.systems import PrimarySource, both_sources


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run 12 integrity checks on the primary source and return checked and failed row counts."""
    return quality.integrity_report(PrimarySource.from_folder(spark, source_dir))


def join_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return primary line count and revenue by date, customer and product match status."""
    return decimals_to_doubles(
        quality.join_loss_report(PrimarySource.from_folder(spark, source_dir))
    )


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile both sources' order lines by month and measure overcounting due to duplicates."""
    primary, secondary = both_sources(spark, source_dir)
    reconciliations = {
        primary.name: quality.reconcile_book(primary),
        secondary.name: quality.reconcile_exports(
            secondary.exported_lines, secondary.exported_orders
        ),
    }
    return decimals_to_doubles(union_with_label(reconciliations, "source"))
