import pytest

from starmart.cli import main
from starmart.sources.exports import ORDER_DETAILS_EXPORT


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object, status: int = 0) -> str:
        assert main([str(argument) for argument in arguments], spark) == status
        return capsys.readouterr().out

    return run_command


def test_primary_source_to_reports_end_to_end(run, small_dir, tmp_path):
    staging = f"csv:{tmp_path}/staging"
    warehouse = tmp_path / "warehouse"
    assert "primary_orders" in run("tables", small_dir).split()
    assert "shipper_id" in run("preview", small_dir, "primary_shippers", "--rows", 2)
    assert "repeated_line" in run("check", small_dir)
    assert run("refresh", small_dir, staging) == run("load", staging, warehouse)
    assert "fact_order" in run("refresh-year", small_dir, warehouse)
    assert "secondary" in run("merge", small_dir, warehouse)
    assert "is_default" in run("filters", warehouse)
    assert "CA total = " in run("kpi-report", warehouse, tmp_path / "report")


def test_both_sources_to_forecast_end_to_end(run, small_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    filter_args = ("--year", 2023, "--category", "Smokehouse")
    run("refresh", small_dir, warehouse, "--secondary", small_dir)
    assert "Smokehouse" in run(
        "dashboard", warehouse, *filter_args, "--report-dir", tmp_path
    )
    assert list(tmp_path.glob("report_*.txt"))
    output = run(
        "forecast",
        warehouse,
        tmp_path,
        *filter_args,
        "--method",
        "growth",
        "--horizon",
        2,
    )
    assert "2024-02-01" in output and "2024-03-01" not in output


def test_job_command_prints_or_writes_result(spark, run, small_dir, tmp_path):
    assert "time_key" in run("job", "dim_time", small_dir)
    run("job", "preview_products", small_dir, "--out-dir", tmp_path)
    assert spark.read.parquet(str(tmp_path / "preview_products.parquet")).count() == 10


def test_streams_process_only_new_files_on_restart(spark, run, small_dir, tmp_path):
    lines_dir = tmp_path / "lines"
    exports_dir = tmp_path / "exports"
    warehouse = tmp_path / "warehouse"
    batch_df = spark.read.parquet(f"{small_dir}/primary_order_details.parquet").limit(
        50
    )
    exports_dir.mkdir()
    run("refresh", small_dir, warehouse)
    for i in (1, 2):
        batch_df.write.parquet(str(lines_dir), mode="append")
        header = ",".join(ORDER_DETAILS_EXPORT.names)
        (exports_dir / f"{i}.csv").write_text(f"{header}\n{i},1,,,,,,,,")
        run("stream-fact", small_dir, warehouse, lines_dir, tmp_path / "fact")
        run("stream-exports", small_dir, exports_dir, tmp_path / "stored")
    run(
        "stream-summary",
        small_dir,
        lines_dir,
        tmp_path / "years",
        "--figures",
        "year-kpis",
    )
    table_paths = (tmp_path / job / "table" for job in ("fact", "stored", "years"))
    assert [spark.read.parquet(str(path)).count() for path in table_paths] == [
        100,
        2,
        1,
    ]


def test_extract_exits_nonzero_when_a_table_fails(run, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "Broken.parquet").write_text("not parquet")
    assert "Broken.csv" in run("extract", tmp_path, tmp_path / "exports", status=1)


def test_rejects_same_source_and_target_without_data_loss(run, tmp_path, caplog):
    (tmp_path / "Orders.csv").write_text("Order ID\n1\n")
    run("extract", f"csv:{tmp_path}", f"file:{tmp_path}/other/../", status=1)
    run("load", f"csv:{tmp_path}", f"csv:{tmp_path}/", status=1)
    refresh_args = ("refresh", tmp_path, tmp_path / "warehouse")
    run(
        *refresh_args,
        "--secondary",
        f"csv:{tmp_path}",
        "--export-dir",
        tmp_path,
        status=1,
    )
    assert caplog.text.count("the same place") == 3
    assert (tmp_path / "Orders.csv").read_text() == "Order ID\n1\n"
