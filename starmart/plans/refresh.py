"""ETL entry points for a full load of the warehouse from its sources."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from starmart.model import StarSchema
from starmart.operators.dimensions import ALL_DIMENSIONS
from starmart.operators.facts import build_star, build_unified_star
from starmart.plans.warehouse import load_warehouse, read_warehouse
from starmart.runtime.threads import run_concurrently
from starmart.sources.stores import CsvFolder, TableStore, check_distinct_locations
from starmart.sources.systems import PrimarySource, SecondarySource

REJECTED_LINES_TABLE = "rejected_lines"

logger = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a refresh fails at `stage`. The cause is chained, and later stages do not run."""

    def __init__(self, stage: str):
        super().__init__(f"The refresh failed at this stage: {stage}")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    logger.info("Starting: %s", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error


def run_etl(
    source: PrimarySource,
    target: TableStore,
    dimensions: Sequence[str] = ALL_DIMENSIONS,
) -> StarSchema:
    """Extract the primary source, build its star schema and overwrite the one in `target`.

    Dimensions omitted from `dimensions` are not extracted, and their foreign keys are null.
    """
    with stage("extract"):
        tables = source.extracted_for(dimensions)
    with stage("build the star"):
        star = build_star(tables, dimensions)
    with stage("load the warehouse"):
        load_warehouse(star, target)
    return read_warehouse(target, star.layout, dimensions)


def export_secondary(
    source: SecondarySource,
    export_dir: str,
    tables: Iterable[str] = tuple(SecondarySource.TABLES),
) -> SecondarySource:
    """Export full secondary tables to CSV and return a source backed by those files.

    Raises if any table fails to export.
    """
    exports = CsvFolder(source.spark, export_dir)
    check_distinct_locations(source.store, exports)

    def export_table(table: str) -> None:
        df = source.stored(table)
        exports.write(table, df)
        exports.schemas[table] = df.schema

    run_concurrently(source.spark, (partial(export_table, table) for table in tables))
    return SecondarySource(exports)


def run_unified_etl(
    primary: PrimarySource,
    secondary: SecondarySource,
    target: TableStore,
    export_dir: str | None = None,
    dimensions: Sequence[str] = ALL_DIMENSIONS,
) -> StarSchema:
    """Rebuild the unified star schema and its rejected lines table in `target`.

    If `export_dir` is set, the secondary source is first exported there and read from those files.
    """
    if export_dir:
        with stage("export the secondary source"):
            secondary = export_secondary(secondary, export_dir)
    with stage("extract"):
        tasks = (
            partial(source.extracted_for, dimensions) for source in (primary, secondary)
        )
        primary, secondary = run_concurrently(target.spark, tasks)
    with stage("build the star"):
        star = build_unified_star([primary, secondary], dimensions)
    with stage("load the warehouse"):
        load_warehouse(star, target, {REJECTED_LINES_TABLE: secondary.rejects})
    return read_warehouse(target, star.layout, dimensions)
