"""Where jobs keep their durable state and outputs.

Jobs that write tables, cut lineage or run streams keep their files under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder, so tests and
single-machine runs work out of the box while a cluster never writes to a
machine-local disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from surveylens.sources.tables import read_if_written

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Version of the layout of durable job state; a new layout never resumes an older one.
STATE_LAYOUT = "v2"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, also set for ``DataFrame.checkpoint``.

    Without the setting, a folder given to ``SparkContext.setCheckpointDir`` counts.
    Raises on a cluster that has neither; a local session gets a temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF) or spark.conf.get(CHECKPOINT_CONF, None)
    if sc.getCheckpointDir() is None:
        if not root and sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set: point it at a folder every executor shares")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="surveylens-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, for state that must survive restarts."""
    key = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/surveylens/{STATE_LAYOUT}/{job}/{key}"


def resumable_folder(spark: SparkSession, job: str, path: str) -> str:
    """The folder with a job's state over the files at ``path``.

    Beside the state stands a list of the files it was given (path, size and time, read
    without opening them). While all of these are there unchanged, runs go on from the
    state, also after files were added. Once one is replaced or gone, a new state begins.
    """
    base = job_folder(spark, job, path)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    known, state = read_if_written(spark, f"{base}/inputs"), 0
    if known is not None:
        state = known.agg(F.max("state")).first()[0]
        given = known.where(F.col("state") == state).select(*files.columns)
        if given.subtract(files).isEmpty():
            files = files.subtract(given)
        else:
            state += 1
    if not files.isEmpty():
        files.write.mode("append").parquet(f"{base}/inputs/state={state}")
    return f"{base}/state={state}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; runs never overwrite each other."""
    return f"{checkpoint_root(spark)}/surveylens/{job}/runs/{uuid.uuid4().hex}"
