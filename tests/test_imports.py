from datetime import datetime
from pathlib import Path

import pytest

from starmart.cli import open_table_store
from starmart.operators.columns import MissingColumnError
from starmart.plans.imports import import_fact, load_typed
from starmart.plans.refresh import REJECTED_LINES_TABLE
from starmart.plans.warehouse import read_preferred_fact
from starmart.sources.exports import ORDER_DETAILS_EXPORT
from starmart.sources.stores import CsvFolder, ParquetFolder
from starmart.streaming.inputs import export_stream
from tests.support import assert_rows, settings

MAPPING = {
    "Qty_a": "quantity",
    "Qty B": "quantity",
    "Price": "unit_price",
    "Absent": "discount",
}


@pytest.fixture
def files(spark, tmp_path):
    return CsvFolder(spark, str(tmp_path))


@pytest.fixture
def target(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "warehouse"))


def test_load_typed_infers_column_types_from_all_values(files, target):
    Path(files.path("t")).write_text(
        "A.1,b,c,d,e,f\n007,1,2024-02-29,True, ,NaN\n2.0, 2.5 ,2024-03-01 10:00:00,NaN,x, \n"
    )
    (df,) = load_typed(files, target).values()
    assert df.schema.simpleString() == (
        "struct<A.1:bigint,b:double,c:timestamp_ntz,d:boolean,e:string,f:string>"
    )
    first_ts = datetime(2024, 2, 29)
    second_ts = datetime(2024, 3, 1, 10)
    assert_rows(
        df, [(7, 1.0, first_ts, True, " ", None), (2, 2.5, second_ts, None, "x", None)]
    )


def test_aliased_measure_columns_are_coalesced_and_malformed_rows_rejected(
    files, target
):
    path = Path(files.path("fact_order"))
    path.write_text(
        "Qty B,Order ID,Qty_a,Price\n,1.0,2,3\n4,9007199254740993.0,NaN,0.5\n"
    )
    expected = [(1, 6.0), (9007199254740993, 2.0)]
    assert_rows(
        read_preferred_fact(files, MAPPING).select("order_id", "line_total"), expected
    )

    path.write_text(path.read_text() + "1,3,,$14\n")
    fact_df = import_fact(files.read("fact_order"), MAPPING, target)
    assert_rows(fact_df.select("order_id", "line_total"), expected)
    assert_rows(target.read(REJECTED_LINES_TABLE), [("3", "1", "$14")])


def test_import_fact_without_total_or_price_raises_before_writing(files, target):
    Path(files.path("fact")).write_text("Qty_a\n1\n")
    with pytest.raises(MissingColumnError, match="unit_price"):
        import_fact(files.read("fact"), MAPPING, target)
    assert not Path(target.folder).exists()


def test_non_multiline_csv_is_split_into_multiple_partitions(spark, tmp_path):
    rows = (",".join([str(i)] * len(ORDER_DETAILS_EXPORT)) for i in range(5000))
    (tmp_path / "in").mkdir()
    csv_path = tmp_path / "in" / "Order_Details.csv"
    csv_path.write_text("\n".join([",".join(ORDER_DETAILS_EXPORT.names), *rows]))
    read_stats = []

    def record_read_stats(df, *_) -> None:
        read_stats.append((df.rdd.getNumPartitions() > 4, df.count()))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        record_read_stats(
            open_table_store(
                spark, f"csv:{csv_path.parent}", None, ["order_details"]
            ).read("Order Details")
        )
        writer = export_stream(spark, str(csv_path.parent), multiline=False).writeStream
        writer = writer.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        ).foreachBatch(record_read_stats)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert read_stats == [(True, 5000)] * 2
