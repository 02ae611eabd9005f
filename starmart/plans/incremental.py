"""Incrementally update a stored warehouse."""

import json
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.model import OrderTables, StarSchema
from starmart.operators.columns import any_of
from starmart.operators.dimensions import (
    ALL_DIMENSIONS,
    dimension_members,
    upsert_dimension,
)
from starmart.operators.facts import fact_order, with_line_total, with_year
from starmart.operators.sales import latest_order_year
from starmart.operators.selection import filter_year
from starmart.plans.refresh import stage
from starmart.plans.warehouse import (
    FACT_TABLE,
    RELOAD_HISTORY_KEY,
    IncompleteWarehouseError,
    changing,
    read_warehouse,
    stored_schema,
    unfinished_change,
)
from starmart.runtime.scratch import materialize, release
from starmart.runtime.threads import run_concurrently
from starmart.schemas import FACT_ORDER, PRIMARY_STAR
from starmart.sources.stores import MissingTableError, TableStore, read_optional
from starmart.sources.systems import PrimarySource

Years = Collection[int | None]

_REFRESH_OPERATION = "incremental refresh"


def merge_dimension(store: TableStore, dimension: str, members: DataFrame) -> DataFrame:
    """Upsert `members` into a stored dimension, and return it with each member's `outcome`.

    Surrogate keys cannot be rebuilt from the source, so the full result is first staged in
    `<dimension>_merge`. If publishing is interrupted, the next run recovers from that table.
    """
    schema = PRIMARY_STAR.schemas[dimension]
    staging_table = f"{dimension}_merge"
    status_key = f"{dimension}_merge_status"
    staging_schema = StructType([*schema, StructField("outcome", StringType())])

    def publish_staged() -> None:
        store.write_note(status_key, "copying")
        store.write(
            dimension, store.read(staging_table, staging_schema).drop("outcome")
        )
        store.write_note(status_key, "complete")

    if store.read_note(status_key) == "copying":
        publish_staged()
    existing_df = read_optional(store, dimension, schema)
    store.write(staging_table, upsert_dimension(existing_df, members, dimension))
    merged_df = store.read(staging_table, staging_schema)
    if (
        not store.exists(dimension)
        or not merged_df.filter("outcome != 'unchanged'").isEmpty()
    ):
        publish_staged()
    return merged_df


def reload_year(
    store: TableStore, fact: DataFrame, year: int, table: str = FACT_TABLE
) -> None:
    """Overwrite only the `year` partition of a stored fact table with that year of `fact`."""
    store.replace_partition(table, "year", year, filter_year(with_year(fact), year))


def refresh_changes(source: PrimarySource, target: TableStore) -> StarSchema:
    """Detect changes in the source and apply them to a stored star schema.

    Dimensions are upserted, preserving surrogate keys (SCD type 1). Each year partition of the
    fact table, including the null partition of undated lines, is compared with the source by
    checksum and overwritten only if it differs, so the refresh is idempotent. If a stage fails,
    reads are rejected until a refresh succeeds.
    """
    return _refresh(source, target, lambda tables, stored_fact: None)


def refresh_year(
    source: PrimarySource, target: TableStore, year: int | None = None
) -> StarSchema:
    """Refresh like `refresh_changes` when the changed year is known, defaulting to the latest.

    Undated lines are also compared, as is every year that orders have moved to or from a compared
    partition. A late-arriving header or a changed date therefore never duplicates or drops a line.
    """

    def get_years_to_compare(tables: OrderTables, stored_fact: DataFrame) -> Years:
        return _linked_years(
            tables,
            stored_fact,
            {None, latest_order_year(tables) if year is None else year},
        )

    return _refresh(source, target, get_years_to_compare)


def with_load_no(fact: DataFrame, store: TableStore) -> DataFrame:
    """Add `load_no`, the load that last wrote each row's year partition. The full load is 1."""
    load_no_expr = F.lit(1)
    latest_load_by_year = {
        year: load_no
        for load_no, years in enumerate(_read_reload_history(store), start=2)
        for year in years
    }
    for year, load_no in latest_load_by_year.items():
        load_no_expr = F.when(_in_years([year]), load_no).otherwise(load_no_expr)
    return fact.withColumn("load_no", load_no_expr)


def _refresh(
    source: PrimarySource,
    target: TableStore,
    get_years_to_compare: Callable[[OrderTables, DataFrame], Years | None],
) -> StarSchema:
    if not target.columnar:
        raise ValueError(
            "Only a warehouse in Parquet or in the catalog is stored by year"
        )
    if not target.exists(FACT_TABLE):
        raise MissingTableError(
            "Only a primary star can be updated, and the warehouse has none"
        )
    if (unfinished := unfinished_change(target, PRIMARY_STAR)) not in (
        None,
        _REFRESH_OPERATION,
    ):
        raise IncompleteWarehouseError(
            f"Another change has to be finished first: {unfinished}"
        )
    with stage("extract"):
        tables = source.extracted()

    def merge(dimension: str) -> DataFrame:
        return merge_dimension(target, dimension, dimension_members(tables, dimension))

    with changing(target, PRIMARY_STAR, _REFRESH_OPERATION):
        with stage("update the dimensions"):
            merged_dims = run_concurrently(
                target.spark, (partial(merge, name) for name in ALL_DIMENSIONS)
            )
        with stage("compare the years"):
            stored_fact = target.read(
                FACT_TABLE, stored_schema(target, PRIMARY_STAR, FACT_TABLE)
            )
            # An interrupted refresh may have left any partition incomplete, so compare them all.
            years = None if unfinished else get_years_to_compare(tables, stored_fact)
            dimensions = dict(zip(ALL_DIMENSIONS, merged_dims, strict=True))
            source_fact = with_year(
                fact_order(_mask_member_ids_outside_years(tables, years), dimensions)
            )
            if years:
                source_fact, stored_fact = source_fact.filter(
                    _in_years(years)
                ), stored_fact.filter(_in_years(years))
            # Materialize the join once for both the comparison and the reload. Line totals are
            # cheaper to recompute than to store.
            staged_fact = materialize(source_fact.drop("line_total"), compact=True)
            source_fact = with_line_total(staged_fact).select(*source_fact.columns)
            source_checksums, stored_checksums = run_concurrently(
                target.spark,
                (partial(_checksums, fact) for fact in (source_fact, stored_fact)),
            )
        if changed_years := {
            checksum.year for checksum in source_checksums ^ stored_checksums
        }:
            with stage("reload the changed years"):
                _replace_years(target, source_fact, changed_years)
    release(staged_fact)
    return read_warehouse(target, PRIMARY_STAR)


def _in_years(years: Years) -> Column:
    return any_of(
        F.isnull("year") if year is None else F.col("year") == year for year in years
    )


def _mask_member_ids_outside_years(
    tables: OrderTables, years: Years | None
) -> OrderTables:
    """Null out dimension IDs on orders outside `years`, which only serve to exclude their lines."""
    if not years:
        return tables
    id_cols = ("customer_id", "employee_id", "shipper_id")
    masked_ids = {name: F.when(_in_years(years), F.col(name)) for name in id_cols}
    return tables.replace(
        orders=with_year(tables.orders).withColumns(masked_ids).drop("year")
    )


def _checksums(fact: DataFrame) -> set:
    """Return the row count and sum of row hashes per year. Both are independent of row order."""
    hash_inputs = [expr for name in FACT_ORDER.names for expr in (F.isnull(name), name)]
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))
    return set(fact.groupBy("year").agg(F.count("*"), checksum).collect())


def _linked_years(tables: OrderTables, stored_fact: DataFrame, years: set) -> Years:
    """Expand `years` with all years transitively linked to them by orders whose year changed."""
    source_years = tables.orders.select(
        "order_id", F.year("order_date").alias("new_year")
    )
    orders = (
        stored_fact.select("order_id", "year")
        .distinct()
        .join(source_years, "order_id", "left")
    )
    year_pairs = [
        set(row) for row in orders.select("year", "new_year").distinct().collect()
    ]
    while (
        expanded_years := years.union(*(pair for pair in year_pairs if pair & years))
    ) != years:
        years = expanded_years
    return years


def _read_reload_history(store: TableStore) -> list[list[int | None]]:
    return json.loads(store.read_note(RELOAD_HISTORY_KEY) or "[]")


def _replace_years(store: TableStore, fact: DataFrame, years: Years) -> None:
    store.write_note(
        RELOAD_HISTORY_KEY, json.dumps([*_read_reload_history(store), list(years)])
    )
    for year in years:
        store.replace_partition(
            FACT_TABLE, "year", year, fact.filter(_in_years([year]))
        )
