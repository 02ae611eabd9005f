"""Write and read the star schema tables of the warehouse.

The seven tables cannot be overwritten atomically, and joining a stale fact table to a new dimension
would silently attribute revenue to the wrong members. A status marker stored with the tables
therefore records whether the last update completed, and reads fail if it did not.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.model import StarSchema
from starmart.operators.columns import (
    conform_to_schema,
    coalesce_mapped_columns,
    union_with_label,
)
from starmart.operators.dimensions import ALL_DIMENSIONS, key_column
from starmart.operators.facts import ensure_line_total, with_year
from starmart.runtime.threads import run_concurrently
from starmart.schemas import PRIMARY_STAR, UNIFIED_STAR, StarLayout
from starmart.sources.stores import (
    TableStore,
    check_distinct_locations,
    read_first_available,
)

FACT_TABLE = "fact_order"
STATUS_COMPLETE = "complete"
# Metadata key listing the years rewritten by each refresh since the last full load.
RELOAD_HISTORY_KEY = "reloaded_years"

_AMOUNT_COLUMNS = {"dim_product": "list_price", FACT_TABLE: "line_total"}


class IncompleteWarehouseError(RuntimeError):
    """Raised when the last warehouse update is still running or was interrupted."""


def _load_status_key(layout: StarLayout) -> str:
    return layout.stored_name("load_status")


def unfinished_change(store: TableStore, layout: StarLayout) -> str | None:
    """Return the description of the running or interrupted update, if any."""
    status = store.read_note(_load_status_key(layout))
    return None if status == STATUS_COMPLETE else status


@contextmanager
def changing(store: TableStore, layout: StarLayout, change: str) -> Iterator[None]:
    """Mark the star schema as incomplete so that reads fail until the block succeeds."""
    store.write_note(_load_status_key(layout), change)
    yield
    store.write_note(_load_status_key(layout), STATUS_COMPLETE)


def write_fact(store: TableStore, fact: DataFrame, table: str = FACT_TABLE) -> None:
    """Overwrite a fact table. Columnar stores partition it by year to allow partition pruning.

    Each task writes the years it holds; repartitioning by year first would cause a skewed shuffle.
    """
    if store.columnar:
        store.write(table, with_year(fact), partition_by="year")
    else:
        store.write(table, store.shortened(fact.drop("year")))


def load_warehouse(
    star: StarSchema,
    target: TableStore,
    side_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite the star schema tables and any `side_tables`. Rerun to recover from a failure.

    `star` must not have been read from `target`; `copy_warehouse` enforces this.
    """
    stored_name = star.layout.stored_name
    tables = {stored_name(table): df for table, df in star.dimensions.items()} | (
        side_tables or {}
    )
    writes = [partial(target.write, table, df) for table, df in tables.items()]
    with changing(target, star.layout, "full load"):
        run_concurrently(
            target.spark,
            [*writes, partial(write_fact, target, star.fact, stored_name(FACT_TABLE))],
        )
        if target.columnar and target.read_note(stored_name(RELOAD_HISTORY_KEY)):
            target.write_note(stored_name(RELOAD_HISTORY_KEY), "")


def stored_schema(store: TableStore, layout: StarLayout, table: str) -> StructType:
    schema = layout.schemas[table]
    if table == FACT_TABLE and store.columnar:
        return StructType([*schema.fields, StructField("year", IntegerType())])
    return schema


def _preferred_layout(store: TableStore) -> StarLayout:
    has_unified_fact = store.exists(UNIFIED_STAR.stored_name(FACT_TABLE))
    is_being_loaded = unfinished_change(store, UNIFIED_STAR) is not None
    return UNIFIED_STAR if has_unified_fact or is_being_loaded else PRIMARY_STAR


def _check_complete(store: TableStore, layout: StarLayout) -> None:
    if (change := unfinished_change(store, layout)) is not None:
        raise IncompleteWarehouseError(
            f"The warehouse's last change is not finished: {change}"
        )


def read_warehouse(
    store: TableStore,
    layout: StarLayout | None = None,
    dimensions: Sequence[str] = ALL_DIMENSIONS,
) -> StarSchema:
    """Read a star schema, defaulting to the unified layout if present, else the primary one."""
    layout = layout or _preferred_layout(store)
    _check_complete(store, layout)
    tables = {
        table: store.read(
            layout.stored_name(table), stored_schema(store, layout, table)
        )
        for table in layout.schemas
        if table == FACT_TABLE or table in dimensions
    }
    fact = tables.pop(FACT_TABLE)
    return StarSchema(layout, tables, fact)


def copy_warehouse(staging: TableStore, target: TableStore) -> StarSchema:
    """Copy a star schema from `staging` (e.g. CSV) to `target` and read it back."""
    check_distinct_locations(staging, target)
    star = read_warehouse(staging)
    load_warehouse(star, target)
    return read_warehouse(target, star.layout)


def read_preferred_fact(
    store: TableStore, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the unified fact table, or else the primary one, with `source` and `line_total` columns.

    Also accepts fact tables written by other tools, which may have only a subset of the columns.
    `mapping` maps their headers to fact column names, as in `coalesce_mapped_columns`.
    """
    _check_complete(store, _preferred_layout(store))

    def get_schema_if_known(layout: StarLayout) -> StructType | None:
        return (
            stored_schema(store, layout, FACT_TABLE)
            if store.read_note(_load_status_key(layout))
            else None
        )

    layouts = (UNIFIED_STAR, PRIMARY_STAR)
    candidates = {
        layout.stored_name(FACT_TABLE): get_schema_if_known(layout)
        for layout in layouts
    }
    mapped_df = coalesce_mapped_columns(
        read_first_available(store, candidates), mapping or {}
    )
    full_schema = stored_schema(store, UNIFIED_STAR, FACT_TABLE)
    target_schema = StructType(
        [field for field in full_schema if field.name in mapped_df.columns]
    )
    fact = ensure_line_total(conform_to_schema(mapped_df, target_schema))
    return (
        fact
        if "source" in fact.columns
        else fact.select(F.lit("primary").alias("source"), "*")
    )


def describe_warehouse(star: StarSchema) -> DataFrame:
    """Return control totals per table: row count, maximum key and sum of the amount column."""

    def compute_totals(table: str, df: DataFrame) -> DataFrame:
        agg_exprs = [F.count("*").alias("row_count")]
        if table != FACT_TABLE:
            agg_exprs.append(F.max(key_column(table)).alias("max_key"))
        if table in _AMOUNT_COLUMNS:
            agg_exprs.append(
                F.zeroifnull(F.sum(_AMOUNT_COLUMNS[table])).alias("amount")
            )
        return df.agg(*agg_exprs)

    return union_with_label(
        {table: compute_totals(table, df) for table, df in star.tables.items()},
        "table_name",
    )
