"""Distribution of this package to executors, so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from claimloom.scratch import new_scratch_path
from claimloom.sources.files import FileSystem

PACKAGE_FOLDER = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all current and future executors, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not PACKAGE_FOLDER.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for py_file in sorted(PACKAGE_FOLDER.rglob("*.py")):
            archive.writestr(
                py_file.relative_to(PACKAGE_FOLDER.parent).as_posix(),
                py_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark)}-code.zip"
    fs = FileSystem(spark, zip_path)
    fs.create(zip_path, buffer.getvalue())
    fs.remove_on_exit(zip_path)
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
