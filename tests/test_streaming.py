"""Check that streaming jobs match batch results when restarted after a post-write crash."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.forecasting.models import forecast
from starmart.operators import metrics
from starmart.operators.dimensions import FACT_DIMENSIONS, build_dimensions
from starmart.operators.facts import fact_order, with_line_total
from starmart.operators.sales import order_sales, product_sales, sales_lines
from starmart.sources.csv_files import write_csv
from starmart.sources.exports import ORDER_DETAILS_EXPORT
from starmart.sources.systems import PrimarySource, SecondarySource
from starmart.streaming import inputs, loads, summaries, tables
from tests.support import assert_rows


@pytest.fixture(scope="module")
def book(spark, awkward_dir):
    return PrimarySource.from_folder(spark, awkward_dir)


@pytest.fixture
def lines(spark, book, tmp_path):
    book.lines.repartition(4).write.parquet(str(tmp_path / "lines"))
    return inputs.line_stream(spark, str(tmp_path / "lines"), files_per_batch=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_with_a_crash(job_factory, stream):
    """Crash between writing and committing the third micro-batch, then restart to replay it."""
    failing_job = job_factory()
    apply_batch = failing_job.apply_batch

    def apply_then_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        if batch_id == 2:
            raise OSError("made-up crash")

    failing_job.apply_batch = apply_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.start(stream).awaitTermination()
    restarted_job = job_factory()
    query = restarted_job.start(stream)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [2, 3]
    return restarted_job


def test_fact_load(book, lines, folder):
    dimensions = build_dimensions(book, FACT_DIMENSIONS)
    job = run_with_a_crash(
        lambda: loads.FactLoad(book.orders, dimensions, folder), lines
    )
    assert_rows(job.table(), fact_order(book, dimensions).collect())


def test_monthly_revenue(book, lines, folder):
    job = run_with_a_crash(lambda: summaries.MonthlyRevenue(book, folder), lines)
    expected = metrics.total_revenue(order_sales(book, "year_month"), ["year_month"])
    assert_rows(job.table(), expected.collect())


def test_year_kpis(book, lines, folder):
    job = run_with_a_crash(lambda: summaries.YearKpis(book, folder), lines)
    sales = sales_lines(book, "year", "customer_key", "product_name").filter(
        "year IS NOT NULL"
    )
    assert_rows(job.table(), metrics.kpi_summary(sales, ["year"]).collect())


def test_category_forecasts(book, lines, folder):
    job = run_with_a_crash(
        lambda: summaries.CategoryForecasts(book, folder, "growth", 6), lines
    )
    sales = product_sales(book, "year_month", "category_name")
    assert_rows(
        job.table(), forecast(sales, "growth", 6, by=["category_name"]).collect()
    )


def test_order_totals_are_independent_of_arrival_order(
    spark, book, lines, folder, tmp_path
):
    book.stored("Orders").repartition(4).write.parquet(str(tmp_path / "headers"))
    headers = inputs.header_stream(spark, str(tmp_path / "headers"), files_per_batch=1)
    updates = loads.order_updates(lines, headers)
    job = run_with_a_crash(
        lambda: loads.OrderTotals(spark, folder, ids_per_bucket=100), updates
    )
    group_cols = ["order_id", "customer_id", "order_date"]
    expected = metrics.total_revenue(
        sales_lines(book, *group_cols[1:]), group_cols
    ).collect()
    assert_rows(job.table(), expected)
    assert_rows(spark.read.parquet(job.table_path).drop("bucket"), expected)
    assert not Path(folder, "checkpoint", "state").exists()


def corrupt_other_buckets(table_path: Path, *keep_buckets: int) -> list[Path]:
    """Corrupt part files outside `keep_buckets` so reading them fails, and return their paths."""
    keep_dirs = {f"bucket={bucket}" for bucket in keep_buckets}
    corrupted = [
        path for path in table_path.rglob("part-*") if path.parent.name not in keep_dirs
    ]
    for path in corrupted:
        path.write_bytes(b"spoiled")
    assert corrupted
    return corrupted


def test_late_arriving_line_touches_only_affected_buckets(spark, book, tmp_path):
    dated_lines = sales_lines(book, "year").filter("year IS NOT NULL AND order_id > 0")
    oldest = dated_lines.sort("order_id").first()
    late_df = book.lines.filter(F.col("order_id") == oldest.order_id)
    totals_job = loads.OrderTotals(spark, str(tmp_path / "totals"), ids_per_bucket=100)
    kpi_job = summaries.YearKpis(book, str(tmp_path / "cards"), buckets_per_year=1)
    totals_job.apply_batch(loads.order_updates(book.lines, book.orders), 0)
    kpi_job.apply_batch(book.lines, 0)
    corrupted = corrupt_other_buckets(
        tmp_path / "totals" / "table", oldest.order_id // 100
    )
    corrupted += corrupt_other_buckets(tmp_path / "cards" / "members", oldest.year)
    totals_job.apply_batch(loads.order_updates(late_df, book.orders.limit(0)), 1)
    kpi_job.apply_batch(late_df, 1)
    assert all(path.read_bytes() == b"spoiled" for path in corrupted)
    bucket_df = spark.read.parquet(
        f"{totals_job.table_path}/bucket={oldest.order_id // 100}"
    )
    assert (
        bucket_df.filter(F.col("order_id") == oldest.order_id).first().line_count
        == 2 * late_df.count()
    )
    sales = sales_lines(
        book.replace(lines=book.lines.union(late_df)),
        "year",
        "customer_key",
        "product_name",
    )
    assert_rows(
        kpi_job.table(),
        metrics.kpi_summary(sales.dropna(subset="year"), ["year"]).collect(),
    )


def test_read_skips_batches_superseded_by_compaction(spark, tmp_path):
    table = tables.BatchAppendTable(
        spark, str(tmp_path / "table"), "id bigint, bucket int", "bucket"
    )
    for batch_id in range(6):
        table.append(
            spark.range(batch_id, 30, 6).selectExpr("id", "int(id % 2) bucket"),
            batch_id,
        )
        if batch_id in (2, 5):
            for superseded_path in table.compact():
                corrupt_other_buckets(Path(superseded_path))
    assert (
        table.compact() == []
        and len(list(tmp_path.glob("table_compacted/*/*/part-*"))) == 4
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(30))
    assert table.read(before=5).count() == 25


def test_upsert_deduplicates_overlapping_exports(spark, awkward_dir, folder, tmp_path):
    source = SecondarySource.from_folder(spark, awkward_dir)
    export_df = source.stored("Order Details").toDF(*ORDER_DETAILS_EXPORT.names)
    write_csv(export_df.repartition(4), str(tmp_path / "exports"))
    stream = inputs.export_stream(spark, str(tmp_path / "exports"), files_per_batch=1)
    job = run_with_a_crash(
        lambda: loads.SecondaryLineUpsert(source.orders, folder), stream
    )
    deduped_df = source.exported_lines.distinct().filter(~F.col("is_rejected"))
    expected = with_line_total(
        deduped_df.join(source.orders, "order_id", "left")
    ).select(*job.COLUMNS)
    assert_rows(job.table(), expected.collect())
    assert job.rejects().count() == source.rejects.count() > 0
