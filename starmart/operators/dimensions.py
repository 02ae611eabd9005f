"""Build the six dimension tables from one or more sources.

Surrogate keys run 1..N in natural key order, so they do not depend on how the input is stored or
partitioned. They shift when members are added or removed: build a fact table together with its
dimensions, or keep keys stable with `upsert_dimension`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart import schemas
from starmart.functions.dates import date_parts
from starmart.model import OrderTables
from starmart.operators.columns import (
    conform_to_schema,
    drop_nulls,
    select_columns,
    union_all,
)
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_surrogate_key
from starmart.runtime.threads import run_concurrently

# Dimensions with a foreign key in the fact table. Category is joined through product.
FACT_DIMENSIONS = (
    "dim_time",
    "dim_customer",
    "dim_product",
    "dim_employee",
    "dim_shipper",
)
ALL_DIMENSIONS = (*FACT_DIMENSIONS, "dim_category")


def key_column(dimension: str) -> str:
    return f"{dimension.removeprefix('dim_')}_key"


def id_column(dimension: str) -> str:
    """Return the name of the dimension's natural key column."""
    return "date" if dimension == "dim_time" else f"{dimension.removeprefix('dim_')}_id"


def distinct_order_dates(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates with their date parts. Dates without orders are omitted."""
    dates = drop_nulls(
        orders.select(F.col("order_date").cast("date").alias("date")), ["date"]
    )
    return dates.distinct().withColumns(date_parts(F.col("date")))


def with_category_name(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category_name` to the products if it is missing. Unknown categories get null."""
    if "category_name" in products.columns:
        return products
    return lookup_join(
        products, {"category_id": categories.select("category_id", "category_name")}
    )


def product_catalog(book: OrderTables) -> DataFrame:
    return with_category_name(book.products, book.categories)


_MEMBER_BUILDERS: dict[str, Callable[[OrderTables], DataFrame]] = {
    "dim_time": lambda book: distinct_order_dates(book.orders),
    "dim_customer": lambda book: book.customers,
    "dim_product": lambda book: book.products,
    "dim_employee": lambda book: book.employees,
    "dim_shipper": lambda book: book.shippers,
    "dim_category": lambda book: book.categories,
}


def dimension_members(book: OrderTables, dimension: str) -> DataFrame:
    """Return a source's rows for one dimension, without surrogate keys."""
    columns = schemas.PRIMARY_STAR.schemas[dimension].names
    attributes = [name for name in columns if name != key_column(dimension)]
    return select_columns(_MEMBER_BUILDERS[dimension](book), attributes)


def build_dimension(book: OrderTables, dimension: str) -> DataFrame:
    """Build a source's dimension by adding a surrogate key to every member, referenced or not."""
    members = dimension_members(book, dimension)
    return with_surrogate_key(members, key_column(dimension), [id_column(dimension)])


def build_dimensions(
    book: OrderTables, dimensions: Sequence[str] = ALL_DIMENSIONS
) -> dict[str, DataFrame]:
    tasks = (partial(build_dimension, book, dimension) for dimension in dimensions)
    return dict(zip(dimensions, run_concurrently(book.spark, tasks), strict=True))


def unified_dimensions(
    books: Sequence[OrderTables], dimensions: Sequence[str] = ALL_DIMENSIONS
) -> dict[str, DataFrame]:
    """Build dimensions across sources. Requesting `dim_product` also builds `dim_category`.

    Dates and category names mean the same in every source and are deduplicated. Other members stay
    source-specific even if their IDs or names match, and are assigned keys in source order.
    """
    names = list(dimensions)
    if "dim_product" in names and "dim_category" not in names:
        names.append("dim_category")
    tasks = (partial(_build_unified_dimension, books, name) for name in names)
    tables = dict(zip(names, run_concurrently(books[0].spark, tasks), strict=True))
    if "dim_product" in tables:
        category_lookup = {"category_name": tables["dim_category"]}
        tables["dim_product"] = lookup_join(tables["dim_product"], category_lookup)
    return {
        name: conform_to_schema(df, schemas.UNIFIED_STAR.schemas[name])
        for name, df in tables.items()
    }


def _build_unified_dimension(books: Sequence[OrderTables], dimension: str) -> DataFrame:
    key_col = key_column(dimension)
    if dimension == "dim_time":
        dates = union_all(book.orders.select("order_date") for book in books)
        return with_surrogate_key(distinct_order_dates(dates), key_col, ["date"])
    if dimension == "dim_category":
        names = union_all(book.categories.select("category_name") for book in books)
        return with_surrogate_key(names.dropna().distinct(), key_col, ["category_name"])
    members = union_all(
        _source_members(book, i, dimension) for i, book in enumerate(books)
    )
    return with_surrogate_key(
        members, key_col, ["_source_no", "_numeric_id", id_column(dimension)]
    )


def _source_members(book: OrderTables, source_index: int, dimension: str) -> DataFrame:
    """Return a source's members with IDs cast to the unified type, plus source and sort columns."""
    members = (
        product_catalog(book)
        if dimension == "dim_product"
        else _MEMBER_BUILDERS[dimension](book)
    )
    id_col = id_column(dimension)
    is_numeric = isinstance(members.schema[id_col].dataType, IntegralType)
    unified_type = schemas.UNIFIED_STAR.schemas[dimension][id_col].dataType
    return members.withColumns(
        {
            "source": F.lit(book.name),
            "_source_no": F.lit(source_index),
            "_numeric_id": (F.col(id_col) if is_numeric else F.lit(None)).cast("long"),
            id_col: F.col(id_col).cast(unified_type),
        }
    )


def upsert_dimension(
    target_df: DataFrame, source_df: DataFrame, dimension: str
) -> DataFrame:
    """Upsert source members into a dimension (SCD Type 1), preserving existing surrogate keys.

    Existing members get their current attributes, or are kept unchanged if no longer in the
    source. New members get keys after the current maximum. The `outcome` column marks each row as
    `inserted`, `updated` or `unchanged`.
    """
    key_col = key_column(dimension)
    id_col = id_column(dimension)
    attributes = [name for name in target_df.columns if name not in (key_col, id_col)]
    current_df = source_df.select(id_col, F.struct(*attributes).alias("current"))
    is_changed = F.col("current").isNotNull() & ~F.col("current").eqNullSafe(
        F.struct(*attributes)
    )
    existing_df = target_df.join(current_df, id_col, "left").select(
        key_col,
        id_col,
        *(
            F.when(is_changed, F.col("current")[a]).otherwise(F.col(a)).alias(a)
            for a in attributes
        ),
        F.when(is_changed, "updated").otherwise("unchanged").alias("outcome"),
    )
    max_key = target_df.agg(F.max(key_col)).first()[0] or 0
    new_df = source_df.select(id_col, *attributes).join(target_df, id_col, "left_anti")
    inserted_df = with_surrogate_key(new_df, key_col, [id_col], start=max_key + 1)
    return existing_df.unionByName(inserted_df.withColumn("outcome", F.lit("inserted")))
