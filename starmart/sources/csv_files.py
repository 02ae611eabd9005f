"""The CSV dialect of exports and staged tables.

Files are comma-separated UTF-8 with a header. A value is quoted if it contains a comma, a quote or
a line break, and embedded quotes are doubled. Only empty fields are read as null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from starmart.functions.names import quoted

ROWS_PER_FILE = 2_000_000
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(headers: Iterable[str]) -> StructType:
    return StructType([StructField(header, StringType()) for header in headers])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, all columns are read as strings.

    The read fails if the header or a value does not match the schema. Multiline files are not
    splittable, so pass `multiline=False` for a single large file with no embedded line breaks.
    Multiline mode is always disabled if the schema has no string columns.
    """
    if schema is not None:
        multiline &= any(field.dataType == StringType() for field in schema)
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema=schema, multiLine=multiline
    )


def _needs_string_cast(dtype: DataType) -> bool:
    """Return whether to cast first: the CSV writer emits `0E-10` for 0 and drops microseconds."""
    is_high_scale_decimal = isinstance(dtype, DecimalType) and dtype.scale > 6
    return is_high_scale_decimal or dtype.typeName().startswith("timestamp")


def strip_trailing_zeros(rows: DataFrame) -> DataFrame:
    """Format decimals without trailing zeros (`1.5000` as `1.5`), to be read back with a schema."""
    string_cols = {
        field.name: rows[quoted(field.name)].cast("string")
        for field in rows.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale > 0
    }
    # With ANSI mode off, tiny values use scientific notation. Do not trim the exponent's zeros.
    return rows.withColumns(
        {
            name: F.when(col.contains("E"), col).otherwise(
                F.rtrim(F.rtrim(col, F.lit("0")), F.lit("."))
            )
            for name, col in string_cols.items()
        }
    )


def write_csv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite `path` with CSV files, capping rows per file since each is read by one task."""
    string_cols = {
        field.name: rows[quoted(field.name)].cast("string")
        for field in rows.schema
        if _needs_string_cast(field.dataType)
    }
    # Quote single-column output, or a null would become a blank line, which readers skip.
    rows.withColumns(string_cols).write.options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path, mode="overwrite", quoteAll=len(rows.columns) == 1)
