from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starmart.operators.columns import MissingColumnError
from starmart.operators.dimensions import FACT_DIMENSIONS, key_column
from starmart.operators.facts import build_star
from starmart.operators.metrics import kpi_summary
from starmart.operators.sales import matched_lines, selected_lines, unified_lines
from starmart.operators.selection import Selection
from starmart.operators.star_sales import (
    enrich_sales,
    enrich_sales_matched,
    star_summary,
)
from starmart.plans import reports, warehouse
from starmart.plans.incremental import merge_dimension, refresh_year
from starmart.plans.refresh import (
    REJECTED_LINES_TABLE,
    StageFailedError,
    run_etl,
    run_unified_etl,
)
from starmart.schemas import UNIFIED_STAR
from starmart.sources.stores import (
    CatalogDatabase,
    CsvFolder,
    MissingTableError,
    ParquetFolder,
)
from starmart.sources.systems import PrimarySource, SecondarySource, both_sources
from tests.sample_tables import write_tables
from tests.support import assert_rows, executed_plan

ATTRIBUTES = [
    "year_month",
    "company_name",
    "product_name",
    "category_name",
    "title",
    "shipper_name",
]


class FailingFolder(ParquetFolder):
    """Parquet store that fails partway through overwriting one table, after deleting its files."""

    def __init__(self, store: ParquetFolder, table: str):
        super().__init__(store.spark, store.folder)
        self.table = table

    def write(self, table, df, partition_by=None):
        super().write(table, df.limit(1) if table == self.table else df, partition_by)
        if table == self.table:
            raise OSError("made-up failure")


@pytest.fixture(scope="module")
def primary(spark, awkward_dir):
    return PrimarySource.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def secondary(spark, awkward_dir):
    return SecondarySource.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def earlier(primary):
    """Return a pre-2024 snapshot of the source, excluding customers who had not yet ordered."""
    orders = primary.orders.filter("order_date < '2024-01-01' OR order_date IS NULL")
    later_orders = primary.orders.filter("order_date >= '2024-01-01'")
    return primary.replace(
        orders=orders,
        lines=primary.lines.join(later_orders, "order_id", "left_anti"),
        customers=primary.customers.join(orders, "customer_id", "left_semi"),
    )


@pytest.fixture(scope="module")
def star(spark, primary, tmp_path_factory):
    return run_etl(
        primary, ParquetFolder(spark, str(tmp_path_factory.mktemp("warehouse")))
    )


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "warehouse"))


def read_part_text(path: Path) -> str:
    (part_file,) = path.glob("part-*")
    return part_file.read_bytes().decode()


def test_full_refresh_overwrites_warehouse_in_any_store(
    spark, small_dir, earlier, store
):
    source = PrimarySource.from_folder(spark, small_dir)
    run_etl(earlier, store)
    loaded = run_etl(source, store)
    expected = build_star(source)
    for name, df in expected.tables.items():
        assert_rows(loaded.tables[name].select(*df.columns), df.collect())


def test_missing_source_column_fails_before_any_write(primary, folder, tmp_path):
    source_store = ParquetFolder(primary.spark, str(tmp_path / "source"))
    for table in primary.TABLES:
        source_store.write(table, primary.stored(table).drop("phone"))
    with pytest.raises(StageFailedError) as exc_info:
        run_etl(PrimarySource(source_store), folder)
    assert exc_info.value.stage == "extract"
    assert isinstance(exc_info.value.__cause__, MissingColumnError)
    assert not Path(folder.folder).exists()


def test_refresh_reads_files_added_after_source_was_opened(primary, folder, tmp_path):
    source_store = ParquetFolder(primary.spark, str(tmp_path / "source"))
    for table in primary.TABLES:
        source_store.write(table, primary.stored(table))
    source = PrimarySource(source_store)
    initial_count = source.lines.count()
    primary.lines.write.parquet(source_store.path("Order Details"), mode="append")
    assert run_etl(source, folder).fact.count() == 2 * initial_count


def test_failed_refresh_blocks_reads_until_rerun(primary, earlier, star, folder):
    run_etl(earlier, folder)
    with pytest.raises(StageFailedError, match="load the warehouse"):
        run_etl(primary, FailingFolder(folder, warehouse.FACT_TABLE))
    for read in (warehouse.read_warehouse, warehouse.read_preferred_fact):
        with pytest.raises(warehouse.IncompleteWarehouseError):
            read(folder)
    with pytest.raises(warehouse.IncompleteWarehouseError):
        refresh_year(primary, folder)
    for name, df in run_etl(primary, folder).tables.items():
        assert_rows(df, star.tables[name].collect())


def test_refresh_year_matches_full_refresh_and_preserves_other_partitions(
    primary, earlier, star, folder
):
    def list_files() -> set[Path]:
        return set(Path(folder.path(warehouse.FACT_TABLE)).glob("year=*/part-*"))

    run_etl(earlier, folder)
    before = list_files()
    for _ in range(2):
        refreshed = refresh_year(primary, folder)
    assert before < list_files() and {
        path.parent.name for path in list_files() - before
    } == {"year=2024"}
    assert_rows(
        star_summary(refreshed, ATTRIBUTES), star_summary(star, ATTRIBUTES).collect()
    )


def test_refresh_year_supports_catalog_store(spark, primary, earlier, star):
    catalog = CatalogDatabase(spark, "yearly")
    with pytest.raises(MissingTableError):
        refresh_year(primary, catalog)
    run_etl(earlier, catalog)
    refreshed = refresh_year(primary, catalog)
    assert_rows(
        star_summary(refreshed, ATTRIBUTES), star_summary(star, ATTRIBUTES).collect()
    )


def test_dimension_merge_preserves_surrogate_keys_after_failed_overwrite(
    primary, earlier, folder
):
    old_rows = (
        merge_dimension(folder, "dim_customer", earlier.customers)
        .drop("outcome")
        .collect()
    )
    with pytest.raises(OSError):
        merge_dimension(
            FailingFolder(folder, "dim_customer"), "dim_customer", primary.customers
        )
    merged_df = merge_dimension(folder, "dim_customer", primary.customers)
    assert {row.outcome for row in merged_df.collect()} == {"unchanged"}
    stored_rows = folder.read("dim_customer").collect()
    assert (
        set(old_rows) < set(stored_rows)
        and len(stored_rows) == primary.customers.count()
    )


def test_unified_star_is_preferred_and_has_referential_integrity(
    primary, secondary, folder
):
    with pytest.raises(MissingTableError):
        warehouse.read_preferred_fact(folder)
    run_etl(primary, folder)
    assert_rows(
        warehouse.read_preferred_fact(folder).select("source").distinct(),
        [("primary",)],
    )

    run_unified_etl(primary, secondary, folder)
    star = warehouse.read_warehouse(folder)
    assert star.layout is UNIFIED_STAR
    assert warehouse.read_preferred_fact(folder).count() == star.fact.count()
    for dimension in FACT_DIMENSIONS:
        key = key_column(dimension)
        foreign_keys = star.fact.select(key).dropna()
        assert foreign_keys.join(star.dimensions[dimension], key, "left_anti").isEmpty()
    lines = unified_lines([primary, secondary], "year", "customer_key", "product_name")
    expected = kpi_summary(lines.filter("year = 2023")).collect()
    assert_rows(reports.build_dashboard(star, Selection(2023)).kpis, expected)


@pytest.fixture(scope="module")
def colliding(spark, tmp_path_factory):
    """Return two sources that each use ID 1 for a different order, customer and product."""
    line = {
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 100,
        "discount": 0,
    }
    order = {"order_id": 1, "customer_id": "1", "order_date": datetime(2024, 1, 5)}
    tables = {
        "primary_order_details": [line],
        "primary_orders": [order],
        "primary_customers": [{"customer_id": "1"}],
        "primary_products": [
            {"product_id": 1, "product_name": "Tea", "category_id": 1}
        ],
        "primary_categories": [{"category_id": 1, "category_name": "Brews"}],
        "secondary_order_details": [
            line | dict(id=1, quantity="3", unit_price="100", discount="0")
        ],
        "secondary_orders": [order | {"customer_id": 1, "order_date": "2024-03-09"}],
        "secondary_customers": [{"id": 1}],
        "secondary_products": [{"id": 1, "product_name": "Mate", "category": "Brews"}],
    }
    return both_sources(
        spark, write_tables(tmp_path_factory.mktemp("colliding"), tables)
    )


def test_unified_etl_is_idempotent_and_keeps_colliding_ids_distinct(
    colliding, folder, tmp_path
):
    first_load = {
        name: df.collect()
        for name, df in run_unified_etl(*colliding, folder).tables.items()
    }
    star = run_unified_etl(*colliding, folder)
    for name, df in star.tables.items():
        assert_rows(df, first_load[name])

    selection = Selection(categories=["Brews"])
    assert_rows(
        reports.build_dashboard(star, selection).kpis, [(400.0, 200.0, 2, "Mate")]
    )
    panel = reports.forecast_panel(
        star, str(tmp_path), selection, ["growth"], horizon=1
    )
    values = [100.0, 0.0, 300.0, 200.0]
    assert_rows(
        panel,
        [
            ("growth", date(2024, month, 1), v, month == 4)
            for month, v in enumerate(values, 1)
        ],
    )
    assert read_part_text(tmp_path / "forecast_growth.csv").startswith(
        "year_month,forecast\n2024-04-01,200.0"
    )
    for invalid_kwargs in ({"horizon": 25}, {"methods": ["guess"]}):
        with pytest.raises(ValueError):
            reports.forecast_panel(star, str(tmp_path), **invalid_kwargs)


def test_failed_rejects_write_leaves_warehouse_incomplete(colliding, folder):
    with pytest.raises(StageFailedError):
        run_unified_etl(*colliding, FailingFolder(folder, REJECTED_LINES_TABLE))
    with pytest.raises(warehouse.IncompleteWarehouseError):
        warehouse.read_warehouse(folder)


def test_missing_staging_table_fails_before_any_write(
    spark, colliding, folder, tmp_path
):
    staging = CsvFolder(spark, str(tmp_path / "staging"))
    run_etl(colliding[0], staging, FACT_DIMENSIONS)
    with pytest.raises(AnalysisException, match="dim_category"):
        warehouse.copy_warehouse(staging, folder)
    assert not Path(folder.folder).exists()


def test_reading_external_fact_casts_columns_and_adds_line_total(spark, tmp_path):
    (tmp_path / "fact_order.csv").write_text(
        "time_key,Quantity,Unit Price\n7.0,3.0,9.8\n,,1\n"
    )
    fact = warehouse.read_preferred_fact(CsvFolder(spark, str(tmp_path)))
    assert_rows(
        fact, [("primary", 7, 3.0, 9.8, 29.4), ("primary", None, None, 1.0, None)]
    )


def test_selection_prunes_fact_partitions_by_year(primary, star):
    selection = Selection(2022, categories=["Smokehouse", "Hot Brews"])
    sales = enrich_sales(star, selection)
    assert (
        "= 2022)]"
        in executed_plan(sales).split("PartitionFilters: ")[1].split("Pushed")[0]
    )
    expected = kpi_summary(selected_lines(primary, selection, "customer_key")).collect()
    assert_rows(reports.build_dashboard(star, selection).kpis, expected)


def test_matched_sales_are_equal_for_star_and_source(primary, star):
    attributes = ["year_month", "company_name", "product_name"]
    expected = (
        matched_lines(primary, *attributes).select(*attributes, "line_total").collect()
    )
    assert_rows(enrich_sales_matched(star).select(*attributes, "line_total"), expected)
    assert len(expected) < enrich_sales(star).count() == primary.lines.count()


def test_report_rows_are_written_in_order(star, tmp_path):
    kpis = reports.build_dashboard(star, Selection(1900)).kpis
    reports.write_selection_report(kpis, str(tmp_path), date(2025, 3, 1))
    assert read_part_text(tmp_path / "report_2025-03-01.txt") == (
        "CA total: 0.00 $\nPanier moyen: 0.00 $\nClients uniques: 0\nTop produit: Aucun\n"
    )

    report = sorted(reports.write_kpi_report(star, str(tmp_path)).collect())
    labels = {
        name: [row.label for row in report if row.section == name]
        for name in ("kpi", "year")
    }
    assert read_part_text(tmp_path / "kpis.txt") == "".join(
        f"{label}\n" for label in labels["kpi"]
    )
    year_lines = read_part_text(tmp_path / "revenue_by_year.csv").splitlines()
    assert [line.split(",")[0] for line in year_lines] == ["year", *labels["year"]]
    products_csv = read_part_text(tmp_path / "top_products.csv")
    assert products_csv.startswith("revenue_rank,product_name,revenue\n1,")
