"""Session helpers: the shared scratch root and per-run folders.

Every job that materialises intermediate data (feature tables, model snapshots, stream
checkpoints) writes below the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``).  A run gets its own fresh sub-folder, so concurrent or repeated
runs never overwrite each other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are designed for on a large cluster; none of them changes a result.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the scratch root."""
    return f"{scratch_root(spark)}/mailsift/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the local filesystem API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> None:
    """Set ``spark.checkpoint.dir`` only where the session leaves it unset (tests, notebooks)."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        os.makedirs(default, exist_ok=True)
        spark.sparkContext.setCheckpointDir(default)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    The package is zipped once per SparkContext into the run's shared scratch folder and
    added with ``addPyFile``, so Arrow kernels defined here can be unpickled on executors.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = scratch_root(spark)
    if "://" in root and not root.startswith("file:"):
        # Clusters with a remote scratch folder ship the package with --py-files.
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = local_path(new_run_dir(spark, "pyfiles"))
    os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "mailsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
