"""Spark session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables put them under the
checkpoint directory the cluster names in ``spark.checkpoint.dir``. Only when
that is unset (local runs and tests) is a private scratch folder created.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages cross to Python for link extraction in Arrow batches; short
    # batches let the JVM and the Python worker work at the same time.
    # Spark also caps a batch in bytes (arrow.maxBytesPerBatch).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Fetching has side effects; never run a task twice on purpose.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crawlkit", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs of this library expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on to an existing session.

    Only the session time zone: hours, days and minutes of the reports are
    UTC. Writers that replace single partitions ask for dynamic overwrite
    themselves, so the session's own overwrite mode is left alone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the session names.

    Only a local session (one machine, as in tests) without one gets a
    private scratch folder; on a cluster a machine-local folder would be lost
    with its executor, so an unset directory is an error there.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage: crawls, upserts and "
                "streams write their tables and checkpoints under it"
            )
        configured = tempfile.mkdtemp(prefix="crawlkit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one job's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/crawlkit/{name}-{uuid.uuid4().hex[:12]}"


@functools.lru_cache
def _code_digest() -> str:
    """A digest of this library's own source, so that results of other code are never taken up."""
    digest = hashlib.sha256()
    for file in sorted(Path(__file__).parent.rglob("*.py")):
        digest.update(file.read_bytes())
    return digest.hexdigest()


def resumable_path(spark: SparkSession, name: str, inputs: str, **parameters) -> str:
    """A folder that a job finds again after a stop, also in a new session.

    It is named by a digest of the job's inputs, its parameters and this
    library's code, so a job on changed inputs starts afresh. Spark makes a new
    checkpoint folder for each session; this one lies beside it. Only one job
    at a time may work in it.
    """
    shared = checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    digest = hashlib.sha256(repr((inputs, sorted(parameters.items()), _code_digest())).encode()).hexdigest()
    return f"{shared}/crawlkit-jobs/{name}-{digest[:24]}"
