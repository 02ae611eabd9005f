"""Make this package importable in the Python workers of every executor."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starmart.runtime.filesystem import qualify_path, write_bytes
from starmart.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors, once per application.

    Does nothing if the package was submitted as an archive, which Spark already distributes.
    """
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, 'package')}.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
