"""Make this package importable on Python workers, for the few jobs that use them."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cabtrace.sources.files import Location
from cabtrace.sources.scratch import create_scratch_dir

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so they do not need it installed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_location = (
        Location(spark, create_scratch_dir(spark, "code")) / "cabtrace-workers.zip"
    )
    zip_location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)
    _contexts_with_package.add(spark.sparkContext)
