"""Table storage backends, used as the sources and targets of every job."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.functions.names import quoted, snake_case, table_file_name
from starmart.operators.columns import conform_to_schema, literal_dataframe
from starmart.runtime import filesystem
from starmart.runtime.session import parquet_compression_options
from starmart.sources.csv_files import read_csv, strip_trailing_zeros, write_csv


class TableKind(Enum):
    USER = "user table"
    VIEW = "view"
    SYSTEM = "system table"


class MissingTableError(LookupError):
    """Raised when a required table is missing from a store."""


class TableStore(ABC):
    """A set of named tables that can be listed, read and overwritten.

    Attributes:
        columnar: Whether tables are cheap to scan repeatedly and support partitioning.
    """

    columnar = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def location(self) -> str:
        """Canonical location, identical for stores that point to the same tables."""

    @abstractmethod
    def entries(self) -> dict[str, TableKind]:
        """Return the kind of every table and view in the store, keyed by name."""

    @abstractmethod
    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the full table, applying `schema` if given. Fails if the table does not exist."""

    @abstractmethod
    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or overwrite the table. Only columnar stores use `partition_by`."""

    def replace_partition(
        self, table: str, column: str, value: int | None, df: DataFrame
    ) -> None:
        """Overwrite one partition of a table with `df`, leaving the others untouched."""
        raise NotImplementedError(
            f"{type(self).__name__} does not store tables in partitions"
        )

    def shortened(self, df: DataFrame) -> DataFrame:
        """Return `df` in this store's most compact form, for tables read back with a schema."""
        return df

    def exists(self, table: str) -> bool:
        return table in self.entries()

    def first_rows(self, table: str, n: int, order_by: str | None) -> DataFrame:
        df = self.read(table)
        return (df.orderBy(order_by) if order_by else df).limit(n)

    def write_note(self, name: str, text: str) -> None:
        """Store a short metadata string, such as load state, alongside the tables."""
        self.write(name, literal_dataframe(self.spark, [{"note": text}], "note string"))

    def read_note(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        return "".join(row[0] for row in self.read(name).take(1))


class _FolderStore(TableStore):
    """Base class for stores with one file, or one folder of part files, per table."""

    extension: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    @property
    def location(self) -> str:
        return f"{self.extension}:{filesystem.qualify_path(self.spark, self.folder)}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table_file_name(table, self.extension)}"

    def entries(self) -> dict[str, TableKind]:
        suffix = f".{self.extension}"
        names = filesystem.list_names(self.spark, self.folder)
        tables = (name.removesuffix(suffix) for name in names if name.endswith(suffix))
        return dict.fromkeys(tables, TableKind.USER)

    def exists(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def write_note(self, name: str, text: str) -> None:
        filesystem.write_text(self.spark, f"{self.folder}/_{name}", text)

    def read_note(self, name: str) -> str | None:
        path = f"{self.folder}/_{name}"
        if not filesystem.exists(self.spark, path):
            return None
        return filesystem.read_text(self.spark, path)


class ParquetFolder(_FolderStore):
    """Tables stored as `<folder>/<table>.parquet`.

    Args:
        compact: Use stronger compression for all tables, not just partitioned ones. Suited to
            folders of tables at order line grain.
    """

    extension = "parquet"
    columnar = True

    def __init__(self, spark: SparkSession, folder: str, compact: bool = False):
        super().__init__(spark, folder)
        self.compact = compact

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.path(table), format="parquet", schema=schema)

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        options = (
            parquet_compression_options(self.spark)
            if self.compact or partition_by
            else {}
        )
        df.write.options(**options, partitionOverwriteMode="static").parquet(
            self.path(table), mode="overwrite", partitionBy=partition_by
        )

    def replace_partition(
        self, table: str, column: str, value: int | None, df: DataFrame
    ) -> None:
        partition_value = (
            "__HIVE_DEFAULT_PARTITION__" if value is None else f"{value:d}"
        )
        writer = df.drop(column).write.options(
            **parquet_compression_options(self.spark)
        )
        writer.parquet(
            f"{self.path(table)}/{column}={partition_value}", mode="overwrite"
        )


class CsvFolder(_FolderStore):
    """Tables stored as `<folder>/<table>.csv`.

    Args:
        schemas: Known schemas, keyed by table name. Other tables are read as strings.
        splittable: Tables delivered as a single large file with no embedded line breaks, which
            can be read in parallel.
    """

    extension = "csv"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] | None = None,
        splittable: Collection[str] = (),
    ):
        super().__init__(spark, folder)
        self.schemas = dict(schemas or {})
        self.splittable = set(map(snake_case, splittable))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schemas.get(table)
        multiline = snake_case(table) not in self.splittable
        return read_csv(self.spark, self.path(table), schema, multiline)

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        write_csv(df, self.path(table))

    def shortened(self, df: DataFrame) -> DataFrame:
        return strip_trailing_zeros(df)


class CatalogDatabase(TableStore):
    """A database in the Spark catalog, created on the first write."""

    columnar = True

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    @property
    def location(self) -> str:
        return f"catalog:{self.database.lower()}"

    @cached_property
    def _quoted_database(self) -> str:
        return ".".join(map(quoted, self.database.split(".")))

    def _qualified(self, table: str) -> str:
        return f"{self._quoted_database}.{quoted(table)}"

    def entries(self) -> dict[str, TableKind]:
        return {
            table.name: TableKind.VIEW if table.tableType == "VIEW" else TableKind.USER
            for table in self.spark.catalog.listTables(self.database)
            if not table.isTemporary
        }

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        df = self.spark.table(self._qualified(table))
        return df if schema is None else conform_to_schema(df, schema)

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._quoted_database}")
        df.write.saveAsTable(
            self._qualified(table), mode="overwrite", partitionBy=partition_by
        )

    def replace_partition(
        self, table: str, column: str, value: int | None, df: DataFrame
    ) -> None:
        target = self._qualified(table)
        data_cols = [
            name for name in self.spark.table(target).columns if name != column
        ]
        literal = "NULL" if value is None else f"{value:d}"
        self.spark.sql(
            f"INSERT OVERWRITE {target} PARTITION ({quoted(column)} = {literal}) TABLE {{rows}}",
            rows=df.select(*data_cols),
        )


def check_distinct_locations(source: TableStore, target: TableStore) -> None:
    """Raise if the locations match: Spark clears the target first, which would erase the source."""
    if source.location == target.location:
        raise ValueError("The source and the target are the same place")


def read_optional(store: TableStore, table: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. Read errors still propagate."""
    if store.exists(table):
        return store.read(table, schema)
    return literal_dataframe(store.spark, [], schema.simpleString()).limit(0)


def read_first_available(
    store: TableStore, tables: Mapping[str, StructType | None]
) -> DataFrame:
    """Read the first table in `tables` that exists, using the schema given for it."""
    for table, schema in tables.items():
        if store.exists(table):
            return store.read(table, schema)
    raise MissingTableError(f"None of these tables exists: {', '.join(tables)}")
