"""Session helpers: where durable intermediate state goes."""

from __future__ import annotations

import gc
import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

STATE_SUBDIR = "fieldvalue"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Durable state (model rounds, stream progress, written splits) lives under
    it, so a lost executor or a restarted job finds it again.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # A single-machine session has no shared storage to name; it keeps its
        # state in a new folder of its own.
        d = tempfile.mkdtemp(prefix="fieldvalue-state-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), STATE_SUBDIR, *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared state folder."""
    return state_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def reports_path(spark: SparkSession, base: str, job: str) -> str:
    """Where a job keeps its reports about the input folder `base`; a rerun replaces them."""
    return state_path(spark, "reports", hashlib.sha1(os.path.normpath(base).encode()).hexdigest()[:16], job)


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, once per application.

    Jobs that run Python on executors (Arrow-batched model steps) pickle
    functions by reference to this package, so executors need it on their
    path; `addPyFile` distributes a zip of it with the application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="fieldvalue-lib-")
    archive = os.path.join(folder, "fieldvalue.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def keep_loaded_modules() -> None:
    """Takes what a Python worker has loaded out of its garbage collection; call it in tasks of short, frequent jobs.

    Workers collect garbage after every task. Searching all loaded modules
    each time takes longer than many of these tasks, and the next one waits for it.
    """
    if not gc.get_freeze_count():
        gc.freeze()
