"""Import files written by external tools into typed warehouse tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from starmart.functions import typed_text
from starmart.operators.columns import any_of, coalesce_mapped_columns, select_existing
from starmart.operators.facts import ensure_line_total
from starmart.operators.profiling import with_inferred_types
from starmart.plans.refresh import REJECTED_LINES_TABLE
from starmart.plans.warehouse import FACT_TABLE
from starmart.runtime.scratch import materialize, release
from starmart.runtime.threads import run_concurrently
from starmart.schemas import FACT_ORDER
from starmart.sources.extract import list_tables
from starmart.sources.stores import TableStore, check_distinct_locations

# An external fact table may use `product_id`, since it lacks the warehouse's surrogate keys.
_FACT_TYPES = {
    "source": StringType(),
    "order_id": LongType(),
    "product_id": LongType(),
    **{field.name: field.dataType for field in FACT_ORDER},
}


def load_typed(
    exports: TableStore, target: TableStore, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Overwrite tables in `target` with typed copies of schemaless exports (all by default).

    Each column is cast to the narrowest type that fits all its values. Returns the stored tables.
    """
    check_distinct_locations(exports, target)
    table_names = list_tables(exports) if tables is None else list(tables)

    def load_table(table: str) -> DataFrame:
        raw_df = materialize(exports.read(table))
        typed_df = with_inferred_types(raw_df)
        target.write(table, typed_df)
        release(raw_df)
        return target.read(table, typed_df.schema)

    loaded_dfs = run_concurrently(
        target.spark, (partial(load_table, name) for name in table_names)
    )
    return dict(zip(table_names, loaded_dfs, strict=True))


def import_fact(
    external_df: DataFrame,
    column_mapping: Mapping[str, str],
    target: TableStore,
    table: str = FACT_TABLE,
) -> DataFrame:
    """Overwrite `table` with an external fact table, renaming its columns per `column_mapping`.

    Several source columns may map to one warehouse column, and missing ones are ignored. Input
    without a line total must have quantity and price, or nothing is written. Rows with a malformed
    measure are written as strings to the rejected lines table; malformed IDs and dates become
    null. Returns the stored fact table.
    """
    mapped_df = select_existing(
        coalesce_mapped_columns(external_df, column_mapping), _FACT_TYPES
    )
    raw_df = mapped_df.select(
        *(F.col(name).cast("string") for name in mapped_df.columns)
    )
    parsed_cols = {}
    reject_conditions = [F.lit(False)]
    for name in raw_df.columns:
        dtype, raw_col = _FACT_TYPES[name], F.col(name)
        if isinstance(dtype, DecimalType):
            number_format = typed_text.TextFormat(
                typed_text.NUMBER_FORMAT.pattern, dtype
            )
            parsed_cols[name] = number_format.parse(raw_col)
            reject_conditions.append(number_format.is_malformed(raw_col))
        elif dtype == LongType():
            parsed_cols[name] = typed_text.clean_integer(raw_col)
        elif dtype == DateType():
            parsed_cols[name] = typed_text.parse_timestamp(raw_col).cast(dtype)
    schema = ensure_line_total(raw_df.withColumns(parsed_cols)).schema

    flagged_df = materialize(
        raw_df.withColumn("is_rejected", any_of(reject_conditions))
    )
    valid_df, rejected_df = (
        flagged_df.filter(F.col("is_rejected") == flag) for flag in (False, True)
    )
    outputs = {
        table: ensure_line_total(valid_df.withColumns(parsed_cols)),
        REJECTED_LINES_TABLE: rejected_df,
    }
    write_tasks = (
        partial(target.write, name, df.drop("is_rejected"))
        for name, df in outputs.items()
    )
    run_concurrently(target.spark, write_tasks)
    release(flagged_df)
    return target.read(table, schema)
