"""Session-level helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tidemark.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting must name storage that the driver and every executor can reach; it is only read
    here, and its absence is an error on any kind of session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set: name a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    """Tasks to spread per-key work over: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``tidemark.output.dir`` or a folder under the checkpoint root."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not path:
        path = os.path.join(checkpoint_root(spark), "tidemark-output")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(output_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder to cut a long lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per application).

    Jobs with Python tasks run library code on the executors. The package's modules are zipped
    and handed to Spark, which serves them to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tidemark-pkg-")) / "tidemark.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for module in package.rglob("*.py"):
            zf.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
