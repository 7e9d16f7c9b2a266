"""Distribute the library to executors that may not have it installed, for the few tasks that run Python."""

import io
import threading
import uuid
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from clickmill.sources import files
from clickmill.sources.scratch import get_application_folder

_PACKAGE = __name__.partition(".")[0]
_shipped_applications: set[str] = set()
_lock = threading.Lock()


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> SparkSession:
    """Zip the library into the shared folder and add it to the executors' Python path, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_applications:
            buffer = io.BytesIO()
            path = f"{get_application_folder(spark)}/{_PACKAGE}-{uuid.uuid4().hex[:12]}.zip"
            with zipfile.ZipFile(buffer, "w") as archive:
                _add_modules(archive, package_files(_PACKAGE), _PACKAGE)
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(files.to_uri(spark, path))
            _shipped_applications.add(sc.applicationId)
    return spark
