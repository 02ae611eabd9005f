"""Build the order fact table: one row per order line, with five foreign keys and four measures."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import line_total
from starmart.model import OrderTables, StarSchema
from starmart.operators.columns import (
    drop_nulls,
    require_columns,
    select_columns,
    select_existing,
    union_with_label,
)
from starmart.operators.dimensions import (
    ALL_DIMENSIONS,
    build_dimensions,
    id_column,
    key_column,
    unified_dimensions,
)
from starmart.operators.joins import (
    join_order_lines,
    lookup_join,
    materialize_for_size_estimate,
)
from starmart.runtime.threads import run_concurrently
from starmart.schemas import FACT_ORDER, PRIMARY_STAR, UNIFIED_STAR

# Fact rows with a null in any of these are excluded from the warehouse KPI report or add nothing.
REPORT_COLUMNS = ("time_key", "customer_key", "product_key", "line_total")


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add `line_total` using each line's unit price. A missing discount column is treated as 0."""
    require_columns(lines, ["unit_price", "quantity"])
    discount = F.col("discount") if "discount" in lines.columns else F.lit(0)
    total = line_total(F.col("unit_price"), F.col("quantity"), discount)
    return lines.withColumn("line_total", total)


def ensure_line_total(fact: DataFrame) -> DataFrame:
    """Add `line_total` to any fact table that lacks it, raising if it cannot be computed."""
    return fact if "line_total" in fact.columns else with_line_total(fact)


def with_year(fact: DataFrame) -> DataFrame:
    """Add the order `year` if it is missing. A fact table partitioned by year already has it."""
    return (
        fact
        if "year" in fact.columns
        else fact.withColumn("year", F.year("order_date"))
    )


def resolve_order_keys(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each order with its date and its time, customer, employee and shipper keys.

    These keys are looked up once per order rather than once per line. The key is null for a
    dimension that is not provided; `dim_time` is required.
    """
    lookups, null_keys = {}, {}
    for name in ("dim_customer", "dim_employee", "dim_shipper"):
        if name in dimensions:
            lookups[id_column(name)] = dimensions[name].select(
                id_column(name), key_column(name)
            )
        else:
            null_keys[key_column(name)] = F.lit(None).cast("long")
    lookups["order_date"] = dimensions["dim_time"].selectExpr(
        "date AS order_date", "time_key"
    )
    joined_df = lookup_join(
        orders.withColumn("customer_id", F.col("customer_id").cast("string")), lookups
    )
    return select_existing(joined_df.withColumns(null_keys), FACT_ORDER.names)


def build_fact_rows(
    lines: DataFrame, order_headers: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build fact rows from `lines` and the order headers returned by `resolve_order_keys`."""
    products = dim_product.select("product_id", "product_key")
    joined_df = lookup_join(lines, {"product_id": products, "order_id": order_headers})
    return select_columns(with_line_total(joined_df), FACT_ORDER.names)


def fact_order(source: OrderTables, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one fact row per line. Lines with a missing order or unknown ID get null keys."""
    return build_fact_rows(
        source.lines,
        resolve_order_keys(source.orders, dimensions),
        dimensions["dim_product"],
    )


def build_secondary_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join exported order lines and headers, and select whichever fact columns are available.

    Rows are not validated or deduplicated, and the key columns hold the source's natural keys.
    Those keys reference no dimension; use `build_unified_star` to analyse both sources together.
    """
    id_to_key = {
        f"{entity}_id": f"{entity}_key"
        for entity in ("customer", "product", "employee", "shipper")
    }
    joined_df = with_line_total(join_order_lines(lines, orders))
    return select_existing(joined_df.withColumnsRenamed(id_to_key), FACT_ORDER.names)


def union_facts(facts_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union fact tables by column name and add a `source` column. Duplicates are kept."""
    return union_with_label(facts_by_source, "source")


def union_sources(
    sources: Sequence[OrderTables], transform: Callable[[OrderTables], DataFrame]
) -> DataFrame:
    """Apply `transform` to each source and union the results with a `source` column."""
    dfs = run_concurrently(
        sources[0].spark, (partial(transform, source) for source in sources)
    )
    return union_facts(
        {source.name: df for source, df in zip(sources, dfs, strict=True)}
    )


def clean_fact(fact: DataFrame, required: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Drop fact rows with a missing value in any required column. Keys are not reassigned."""
    return drop_nulls(fact, required)


def build_star(
    source: OrderTables, dimension_names: Sequence[str] = ALL_DIMENSIONS
) -> StarSchema:
    """Build one source's star schema. The dimensions must include `dim_time` and `dim_product`."""
    dimensions = build_dimensions(source, dimension_names)
    return StarSchema(PRIMARY_STAR, dimensions, fact_order(source, dimensions))


def build_unified_star(
    sources: Sequence[OrderTables], dimension_names: Sequence[str] = ALL_DIMENSIONS
) -> StarSchema:
    """Build one star schema across sources, joining each line only to its own source's members."""
    dimensions = unified_dimensions(sources, dimension_names)

    def filter_dimensions(source: OrderTables) -> dict[str, DataFrame]:
        """Keep only this source's IDs and keys, so size estimates reflect just the joined data."""
        matches_source = F.col("source") == source.name
        return dimensions | {
            name: materialize_for_size_estimate(
                df.filter(matches_source).select(id_column(name), key_column(name))
            )
            for name, df in dimensions.items()
            if "source" in df.columns
        }

    fact = union_sources(
        sources, lambda source: fact_order(source, filter_dimensions(source))
    )
    return StarSchema(UNIFIED_STAR, dimensions, fact)
