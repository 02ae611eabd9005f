"""Select, rename and cast columns, and union DataFrames by column name."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from starmart.functions.names import quoted, snake_case
from starmart.functions.typed_text import is_missing, cast_strict


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing required column: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(missing)


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to `candidate` until it collides with no column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert column names to snake case, then apply `mapping`, ignoring missing columns."""
    renames = {snake_case(old): new for old, new in (mapping or {}).items()}
    names = [renames.get(name, name) for name in map(snake_case, df.columns)]
    return df if names == df.columns else df.toDF(*names)


def coalesce_mapped_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns like `rename_columns`, coalescing those that map to the same name.

    Uses the first non-missing value, in `mapping` order.
    """
    renames = {snake_case(header): name for header, name in mapping.items()}
    priority = {header: index for index, header in enumerate(renames)}
    sources: dict[str, list[Column]] = {}
    for header in sorted(
        df.columns, key=lambda name: priority.get(snake_case(name), len(priority))
    ):
        name = renames.get(snake_case(header), snake_case(header))
        sources.setdefault(name, []).append(df[quoted(header)])

    def coalesce_values(columns: list[Column]) -> Column:
        candidates = [
            F.when(~is_missing(column.cast("string")), column)
            for column in columns[:-1]
        ]
        return F.coalesce(*candidates, columns[-1])

    return df.select(
        *(coalesce_values(columns).alias(name) for name, columns in sources.items())
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, raising `MissingColumnError` if any is missing."""
    require_columns(df, columns)
    return df.select(*columns)


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in order, skipping any that are missing."""
    return df.select(*(name for name in columns if name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, raising if any is missing."""
    require_columns(df, schema.names)

    def cast_column(name: str, target_type: DataType) -> Column | str:
        source_type = df.schema[name].dataType
        if source_type == target_type:
            return name
        if source_type == StringType() or isinstance(target_type, DecimalType):
            return cast_strict(F.col(name), target_type).alias(name)
        return F.col(name).cast(target_type).alias(name)

    return df.select(*(cast_column(field.name, field.dataType) for field in schema))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`.

    Unlike `dropna`, this uses one predicate per column, which Spark can push down to the column's
    source table, turning a left join with that table into an inner join.
    """
    require_columns(df, columns)
    dtypes = dict(df.dtypes)
    predicates = [F.col(name).isNotNull() for name in columns]
    predicates += [
        ~F.isnan(name) for name in columns if dtypes[name] in ("float", "double")
    ]
    return df.filter(reduce(operator.and_, predicates)) if predicates else df


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before displaying a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like `union_all`, prepending a `label_col` column with each input's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call rather than element by element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or status records without a Python worker."""
    records = literal_array(rows, DataType.fromDDL(schema).simpleString())
    return spark.range(0, 1, 1, 1).select(F.inline(records))
