"""Type inference and profiling for string columns in exports that have no schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starmart.functions.names import quoted
from starmart.functions.typed_text import (
    BOOLEAN_FORMAT,
    INTEGER,
    NUMBER_FORMAT,
    TIME_FORMAT,
    TextFormat,
    is_missing,
)
from starmart.operators.columns import any_of, union_all

# Ordered from narrowest to widest: a column gets the first type that parses all its values.
_CANDIDATE_TYPES = {
    "integer": INTEGER,
    "number": NUMBER_FORMAT,
    "time": TIME_FORMAT,
    "boolean": BOOLEAN_FORMAT,
}


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column and count the values that parse as each type.

    All values are checked, so a single nonconforming value makes the column fall back to `text`.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value = F.col("value")
    value_type = F.when(is_missing(value), "missing")
    for name, fmt in _CANDIDATE_TYPES.items():
        value_type = value_type.when(fmt.parse(value).isNotNull(), name)
    values = F.array(*map(quoted, string_columns))
    unpivoted = df.select(F.posexplode(values).alias("column_no", "value"))
    observed_counts = unpivoted.groupBy(
        "column_no", value_type.otherwise("text").alias("kind")
    ).count()
    # Add a placeholder row per column so that it appears in the result even if the table is empty.
    placeholders = df.sparkSession.range(0, len(string_columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    type_counts = union_all([observed_counts, placeholders])

    def count_values(*type_names: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*type_names), F.col("count")).otherwise(0)
        )

    counts = type_counts.groupBy(
        F.lit(string_columns)[F.col("column_no")].alias("column_name")
    ).agg(
        count_values("missing").alias("missing_count"),
        count_values(*_CANDIDATE_TYPES, "text").alias("value_count"),
        count_values("integer").alias("integer_count"),
        count_values("integer", "number").alias("number_count"),
        count_values("time").alias("time_count"),
        count_values("boolean").alias("boolean_count"),
    )
    inferred_type = F.when(F.col("value_count") == 0, "empty")
    for name in _CANDIDATE_TYPES:
        inferred_type = inferred_type.when(
            F.col(f"{name}_count") == F.col("value_count"), name
        )
    return counts.select(
        "column_name",
        inferred_type.otherwise("text").alias("inferred_type"),
        *counts.columns[1:],
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Convert each string column to its inferred type.

    Columns inferred as text are unchanged. Columns with only missing values become null strings.
    """
    typed_columns = {}
    for name, type_name in (
        infer_types(df).select("column_name", "inferred_type").collect()
    ):
        if type_name in _CANDIDATE_TYPES:
            typed_columns[name] = _CANDIDATE_TYPES[type_name].parse(df[quoted(name)])
        elif type_name == "empty":
            typed_columns[name] = F.lit(None).cast("string")
    return df.withColumns(typed_columns)


def typed_values(df: DataFrame) -> DataFrame:
    """Unpivot the output of `with_inferred_types` to one row per non-null value.

    Each value is stored in the column named after its type. `row_id` is the first input column.
    """
    type_names = {
        fmt.dtype: type_name for type_name, fmt in _CANDIDATE_TYPES.items()
    } | {StringType(): "text"}

    def build_value_struct(field: StructField) -> Column:
        value = df[quoted(field.name)]
        value_columns = (
            (value if dtype == field.dataType else F.lit(None).cast(dtype)).alias(
                f"{type_name}_value"
            )
            for dtype, type_name in type_names.items()
        )
        name = F.lit(field.name)
        type_name = F.lit(type_names[field.dataType])
        value_struct = F.struct(
            name.alias("column_name"), type_name.alias("stored_type"), *value_columns
        )
        return F.when(value.isNotNull(), value_struct)

    exploded_values = F.inline(F.array(*map(build_value_struct, df.schema)))
    return df.select(df[0].cast("long").alias("row_id"), exploded_values).dropna(
        subset="column_name"
    )


def malformed_values(
    df: DataFrame, id_col: str, formats: Mapping[str, TextFormat]
) -> DataFrame:
    """Return values that fail to parse in their column's format, with occurrences per row id."""
    malformed_flags = {
        name: fmt.is_malformed(F.col(name)) for name, fmt in formats.items()
    }
    malformed_rows = df.filter(any_of(malformed_flags.values())).select(
        F.col(id_col).alias("row_id"),
        *(
            F.when(flag, F.col(name)).alias(name)
            for name, flag in malformed_flags.items()
        ),
    )
    unpivoted = malformed_rows.unpivot(
        "row_id", list(formats), "column_name", "raw_value"
    )
    parse_failures = unpivoted.filter(F.col("raw_value").isNotNull())
    return parse_failures.groupBy(*parse_failures.columns).agg(
        F.count("*").alias("copies")
    )
