"""Tests that an incremental refresh matches a full refresh and that the audit detects drift."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.operators.facts import build_star
from starmart.operators.star_sales import star_summary
from starmart.plans import warehouse
from starmart.plans.audit import audit_warehouse
from starmart.plans.incremental import refresh_changes, refresh_year, with_load_no
from starmart.plans.refresh import StageFailedError, run_etl
from starmart.sources.stores import CatalogDatabase, ParquetFolder
from starmart.sources.systems import PrimarySource
from tests.support import assert_rows

ATTRIBUTES = [
    "order_id",
    "date",
    "company_name",
    "product_name",
    "title",
    "shipper_name",
]


class FailingPartitionStore(ParquetFolder):
    def replace_partition(self, table, column, value, df):
        super().replace_partition(table, column, value, df.limit(1))
        raise OSError("made-up failure")


@pytest.fixture(scope="module")
def primary(spark, awkward_dir):
    return PrimarySource.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def fully_refreshed(primary):
    return star_summary(build_star(primary), ATTRIBUTES).collect()


@pytest.fixture(scope="module")
def outdated(primary):
    """Return a stale snapshot of the source.

    A third of the 2024 order headers have not arrived yet, and a third of the 2023 and 2024
    orders are dated in the other year.
    """
    year = F.year("order_date")
    bucket = F.pmod("order_id", 3)
    month_offset = F.when(year == 2024, -12).when(year == 2023, 12).otherwise(0)
    month_offset *= (bucket == 1).cast("int")
    orders_df = primary.orders.filter(~year.eqNullSafe(2024) | (bucket != 0))
    return primary.replace(
        orders=orders_df.withColumn(
            "order_date", F.add_months("order_date", month_offset)
        )
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_refresh_year_matches_full_refresh_with_late_and_redated_orders(
    spark, primary, outdated, fully_refreshed, tmp_path, in_catalog
):
    store = (
        CatalogDatabase(spark, "redated")
        if in_catalog
        else ParquetFolder(spark, str(tmp_path))
    )
    run_etl(outdated, store)
    assert_rows(
        star_summary(refresh_year(primary, store, 2024), ATTRIBUTES), fully_refreshed
    )


def test_refresh_changes_detects_changed_years_and_recovers_from_failure(
    spark, primary, outdated, fully_refreshed, tmp_path
):
    def list_part_files() -> set[Path]:
        return {
            path
            for path in Path(store.folder).rglob("part-*")
            if "_merge" not in str(path)
        }

    store = ParquetFolder(spark, str(tmp_path / "warehouse"))
    run_etl(outdated, store)
    assert not audit_warehouse(primary, store, str(tmp_path)).isEmpty()
    initial_files = list_part_files()
    with pytest.raises(StageFailedError, match="reload the changed years"):
        refresh_changes(primary, FailingPartitionStore(spark, store.folder))
    with pytest.raises(warehouse.IncompleteWarehouseError):
        warehouse.read_warehouse(store)

    refresh_changes(primary, store)
    refreshed_files = list_part_files()
    star = refresh_changes(primary, store)
    assert list_part_files() == refreshed_files
    assert {
        path for path in initial_files if path.parent.name == "year=2022"
    } & refreshed_files
    reloaded_df = (
        with_load_no(star.fact, store).filter("load_no > 1").select("year").distinct()
    )
    assert_rows(reloaded_df, [(2023,), (2024,), (None,)])
    assert_rows(star_summary(star, ATTRIBUTES), fully_refreshed)
    assert audit_warehouse(primary, store, str(tmp_path)).isEmpty()
