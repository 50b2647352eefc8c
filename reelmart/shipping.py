"""Distribute this library to executors for jobs that run Python code in their tasks."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelmart.scratch import new_scratch_dir
from reelmart.sources.folders import Folder

_PACKAGE = Path(__file__).resolve().parent
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, even if executors do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source_path in sorted(_PACKAGE.rglob("*.py")):
            zip_file.write(source_path, source_path.relative_to(_PACKAGE.parent))
    folder = Folder(spark, new_scratch_dir(spark, "code"))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    folder.remove_on_exit()
    spark.sparkContext.addPyFile(folder / zip_name)
    _contexts_with_library.add(spark.sparkContext)
