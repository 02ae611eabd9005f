"""Read-only, line-level reconciliation of a stored warehouse against its source."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model import OrderTables, StarSchema
from starmart.operators.columns import any_of, union_with_label
from starmart.operators.dimensions import FACT_DIMENSIONS, id_column, key_column
from starmart.operators.facts import with_line_total
from starmart.operators.joins import lookup_join
from starmart.plans.warehouse import read_warehouse
from starmart.runtime.scratch import materialize, release
from starmart.runtime.threads import run_concurrently
from starmart.schemas import PRIMARY_STAR
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.stores import TableStore
from starmart.sources.systems import PrimarySource

_MEASURES = ("quantity", "unit_price", "discount", "line_total")
_COMPARED_COLUMNS = ("order_id", *map(id_column, FACT_DIMENSIONS), *_MEASURES)
_HEADER_DIMENSIONS = ("dim_customer", "dim_employee", "dim_shipper", "dim_time")


def audit_warehouse(
    source: PrimarySource, warehouse: TableStore, out_dir: str
) -> DataFrame:
    """Write the result of `differing_orders` to `differing_orders.csv` and read it back."""
    star = read_warehouse(warehouse, PRIMARY_STAR, FACT_DIMENSIONS)
    order_diffs = differing_orders(source.extracted_for(FACT_DIMENSIONS), star)
    path = f"{out_dir}/differing_orders.csv"
    write_csv(order_diffs, path)
    return read_csv(warehouse.spark, path, order_diffs.schema)


def differing_orders(tables: OrderTables, star: StarSchema) -> DataFrame:
    """Return orders whose lines are missing, duplicated, modified or have a wrong dimension key.

    Lines are matched one-to-one on date, natural keys and measures. `missing_lines` counts the
    unmatched source lines and `surplus_lines` the unmatched fact rows. `revenue_difference` is
    warehouse revenue minus source revenue.

    On both sides, every line contributes to a 64-bit checksum of its order. Lines are shuffled and
    matched only for orders whose checksums differ.
    """
    mismatched_ids = materialize(_find_mismatched_order_ids(tables, star))

    def filter_to_mismatched(df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(
            df, {"order_id": mismatched_ids.withColumn("is_suspect", F.lit(True))}
        )
        return materialize(
            flagged_df.filter("is_suspect OR order_id IS NULL").drop("is_suspect")
        )

    tasks = (
        partial(filter_to_mismatched, df)
        for df in (tables.lines, tables.orders, star.fact)
    )
    lines, orders, fact = run_concurrently(tables.spark, tasks)
    release(mismatched_ids)
    return _diff_order_lines(
        tables.replace(lines=lines, orders=orders), replace(star, fact=fact)
    )


def _find_mismatched_order_ids(tables: OrderTables, star: StarSchema) -> DataFrame:
    """Return the IDs of orders whose stored keys or measures differ from the expected values."""
    key_mappings = {
        id_column(name): _expected_key_mapping(tables, star, name)
        for name in FACT_DIMENSIONS
    }
    lines = with_line_total(
        lookup_join(
            tables.lines, {"product_id": materialize(key_mappings.pop("product_id"))}
        )
    )
    source_checksums = lines.groupBy("order_id").agg(
        _checksum([_expected_key_hash("dim_product"), *map(F.col, _MEASURES)]).alias(
            "due_lines"
        )
    )
    orders = lookup_join(
        tables.orders.withColumnRenamed("order_date", "date"), key_mappings
    )
    headers = orders.groupBy("order_id").agg(
        F.count("*").alias("headers"),
        F.min(_null_aware_hash(map(_expected_key_hash, _HEADER_DIMENSIONS))).alias(
            "due_header"
        ),
    )
    header_hash = _null_aware_hash(map(_stored_key_hash, _HEADER_DIMENSIONS))
    stored_checksums = star.fact.groupBy("order_id").agg(
        _checksum([_stored_key_hash("dim_product"), *map(F.col, _MEASURES)]).alias(
            "lines"
        ),
        F.when(F.min(header_hash) == F.max(header_hash), F.min(header_hash)).alias(
            "header"
        ),
    )
    null_header_hash = _null_aware_hash(
        F.lit(None).cast("long") for _ in _HEADER_DIMENSIONS
    )
    is_match = (
        F.col("lines").eqNullSafe(F.col("due_lines"))
        & F.col("header").eqNullSafe(F.coalesce("due_header", null_header_hash))
        & (F.zeroifnull("headers") <= 1)
    )
    joined_df = source_checksums.join(headers, "order_id", "left").join(
        stored_checksums, "order_id", "full"
    )
    return joined_df.filter(~is_match).select("order_id")


def _expected_key_mapping(
    tables: OrderTables, star: StarSchema, dimension: str
) -> DataFrame:
    """Map source natural keys to stored surrogate keys, where that mapping is one-to-one."""
    key_col = key_column(dimension)
    id_col = id_column(dimension)
    dim_df = star.dimensions[dimension]
    for group_col, value_col in ((key_col, id_col), (id_col, key_col)):
        dim_df = dim_df.groupBy(group_col).agg(
            F.when(F.count("*") == 1, F.min(value_col)).alias(value_col)
        )
    if dimension == "dim_time":
        return dim_df
    key_mapping = (
        _source_members(tables)[id_col].select(id_col).join(dim_df, id_col, "left")
    )
    return key_mapping.withColumn(f"knows_{id_col}", F.lit(True))


def _stored_key_hash(dimension: str) -> Column:
    """Return a hash of the surrogate key, or null if the key is null."""
    key = F.col(key_column(dimension))
    return F.when(key.isNotNull(), _null_aware_hash([key]))


def _expected_key_hash(dimension: str) -> Column:
    """Return the expected `_stored_key_hash` for a source row.

    A member that exists in the source but has no surrogate key never matches a stored hash.
    """
    is_known = F.isnotnull(
        "date" if dimension == "dim_time" else f"knows_{id_column(dimension)}"
    )
    return F.when(is_known, _null_aware_hash([F.col(key_column(dimension))]))


def _null_aware_hash(columns: Iterable[Column]) -> Column:
    """Hash the columns together with their null flags, since a plain hash skips nulls."""
    return F.xxhash64(
        *(expr for column in columns for expr in (column.isNull(), column))
    )


def _checksum(columns: Iterable[Column]) -> Column:
    """Aggregate the row count and sum of row hashes, split into 32-bit halves to avoid overflow."""
    row_hash = _null_aware_hash(columns)
    return F.struct(
        F.count("*").alias("rows"),
        F.sum(F.shiftright(row_hash, 32)).alias("high"),
        F.sum(F.shiftright(F.shiftleft(row_hash, 32), 32)).alias("low"),
    )


def _diff_order_lines(tables: OrderTables, star: StarSchema) -> DataFrame:
    is_stored = F.col("side") == "stored"
    line_total = F.col("line_total")
    lines = union_with_label(
        {"source": _source_lines(tables), "stored": _stored_lines(star)}, "side"
    )
    line_counts = lines.groupBy(*_COMPARED_COLUMNS, "is_dangling").agg(
        F.count_if(~is_stored).alias("in_source"),
        F.count_if(is_stored).alias("in_star"),
        F.sum(F.when(is_stored, line_total).otherwise(-line_total)).alias("difference"),
    )
    count_diff = F.col("in_star") - F.col("in_source")
    order_diffs = line_counts.groupBy("order_id").agg(
        F.sum("in_source").alias("source_lines"),
        F.sum("in_star").alias("stored_lines"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_lines"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_lines"),
        F.zeroifnull(F.sum("difference")).alias("revenue_difference"),
    )
    return order_diffs.filter(F.col("missing_lines") + F.col("surplus_lines") > 0)


def _source_members(tables: OrderTables) -> dict[str, DataFrame]:
    return {
        "customer_id": tables.customers,
        "employee_id": tables.employees,
        "shipper_id": tables.shippers,
        "product_id": tables.products,
    }


def _source_lines(tables: OrderTables) -> DataFrame:
    """Return source lines with their order date and natural keys. Unmatched keys become null."""
    member_tables = _source_members(tables)
    id_lookups = {
        name: df.selectExpr(name, f"{name} AS known_{name}")
        for name, df in member_tables.items()
    }
    products = id_lookups.pop("product_id")
    headers = lookup_join(
        tables.orders.withColumnRenamed("order_date", "date"), id_lookups
    )
    lines = lookup_join(tables.lines, {"product_id": products, "order_id": headers})
    resolved_lines = lines.withColumns(
        {name: F.col(f"known_{name}") for name in member_tables}
    )
    return with_line_total(resolved_lines).select(
        *_COMPARED_COLUMNS, F.lit(False).alias("is_dangling")
    )


def _stored_lines(star: StarSchema) -> DataFrame:
    """Return fact rows with their natural keys, flagging orphaned foreign keys as `is_dangling`."""
    key_to_id_col = {key_column(name): id_column(name) for name in FACT_DIMENSIONS}
    id_lookups = {
        key_column(name): star.dimensions[name].select(
            key_column(name), id_column(name)
        )
        for name in FACT_DIMENSIONS
    }
    is_dangling = any_of(
        F.isnotnull(key_col) & F.isnull(id_col)
        for key_col, id_col in key_to_id_col.items()
    )
    return lookup_join(star.fact, id_lookups).select(
        *_COMPARED_COLUMNS, is_dangling.alias("is_dangling")
    )
