"""Making this package importable on the workers of a cluster.

Python functions that run inside tasks are sent by reference, so executors
must be able to import the package they live in. A job that was started with
the package only on the driver's path sends a zip of the sources along.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to all executors, once per application.

    Spark's own file distribution carries the zip; executors fetch it before
    their next task, also those that join later.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="ecoledger-package-"), "ecoledger-package.zip")
    parent = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(_PACKAGE_DIR):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
