"""Session settings and the shared working folder.

Jobs that write (raw partitions, rejects, merged table versions, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import logging
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC wall clocks, adaptive execution with skew
# handling, and decimal/ANSI semantics as Spark 4 ships them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's jobs.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh temporary folder, recorded in the session so later calls agree; a
    cluster session without it is an error.
    """
    value = _configured_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="tallyhouse-")
        log.warning("%s is unset; using %s for this local session", CHECKPOINT_DIR_KEY, value)
        spark.conf.set(CHECKPOINT_DIR_KEY, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value.rstrip("/") + "/rdd")
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tallyhouse/{job}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of the session's executors, once per application.

    Functions that run in tasks import it there, whether or not the cluster has it installed.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tallyhouse-code-')}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
