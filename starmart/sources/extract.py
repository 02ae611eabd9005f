"""List, preview and export the tables of a source."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.names import table_file_name
from starmart.operators.columns import literal_dataframe
from starmart.runtime.errors import summarize_error
from starmart.runtime.threads import run_concurrently
from starmart.sources.stores import (
    CsvFolder,
    TableKind,
    TableStore,
    check_distinct_locations,
)

_MANIFEST = (
    "table_name string, file_name string, row_count bigint, column_count int,"
    " failed boolean, error string"
)


def list_tables(source: TableStore) -> list[str]:
    """Return the sorted names of the source's user tables, excluding views and system tables."""
    return sorted(
        name for name, kind in source.entries().items() if kind is TableKind.USER
    )


def preview_table(
    source: TableStore, table: str, n: int = 10, order_by: str | None = None
) -> DataFrame:
    """Return the first `n` rows to test a connection. The limit is pushed down to databases."""
    if n < 1:
        raise ValueError(f"A preview needs at least one row, not {n}")
    return source.first_rows(table, n, order_by)


def extract_tables(
    source: TableStore, out_dir: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Export `tables` (all user tables by default) as CSV and return a manifest.

    Manifest counts come from the written files. A failed table is recorded in the manifest with
    its error and does not stop the other exports.
    """
    target = CsvFolder(source.spark, out_dir)
    check_distinct_locations(source, target)
    names = list_tables(source) if tables is None else tables
    table_by_file: dict[str, str] = {}

    def export_table(table: str) -> dict:
        entry = {"table_name": table, "failed": False}
        try:
            entry["file_name"] = table_file_name(table)
            if (
                existing_table := table_by_file.setdefault(entry["file_name"], table)
            ) != table:
                raise ValueError(f"The table {existing_table!r} has the same file name")
            target.write(table, source.read(table))
            written_df = target.read(table)
            entry.update(
                row_count=written_df.count(), column_count=len(written_df.columns)
            )
        except Exception as error:
            entry.update(failed=True, error=summarize_error(error))
        return entry

    entries = run_concurrently(
        source.spark, (partial(export_table, name) for name in dict.fromkeys(names))
    )
    return literal_dataframe(source.spark, entries, _MANIFEST)
