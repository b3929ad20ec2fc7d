"""Session construction and shared storage locations.

Jobs that write tables (marts, quarantine folders, models, streaming
checkpoints) place them under the shared folder that the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; a job never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit the jobs of this library on any cluster size: adaptive
# execution re-plans joins and partition counts from runtime sizes and
# splits skewed join partitions; session time is UTC so dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (ticket totals of open days) can outgrow memory; RocksDB
    # keeps it on local disk with checkpointed deltas.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "revlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Also makes sure the context checkpoints there, so ``checkpoint()`` works.
    A session with no such folder may only run in local mode, where a fresh
    scratch folder stands in; on a cluster the call fails, because a
    machine-local folder would not be reachable from the executors.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor can reach before running jobs that write tables")
        value = tempfile.mkdtemp(prefix="revlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Deterministic output folder of ``job`` for the inputs in ``source_dir``.

    The same job over the same inputs always writes to the same place, which
    makes reruns replace earlier output instead of adding to it.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/revlake/{job}/{digest}"


def layout_tag(*parts: object) -> str:
    """Short fingerprint of a stored table's layout (columns, parameters).

    Folders that jobs reuse across runs (models, histories) carry it in their
    name, so a run with a different layout starts afresh instead of reading
    files it cannot interpret.
    """
    return hashlib.sha1(repr(parts).encode("utf-8")).hexdigest()[:8]
