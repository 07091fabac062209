"""Session settings the engine relies on, and where it keeps intermediate state.

Two settings change results, so every job entry point applies them:

* ``spark.sql.session.timeZone = UTC``: stored times, minutes and hours are UTC.
* ``spark.sql.variant.allowDuplicateKeys = true``: a JSON body with a repeated key
  is read with the last value winning, as common JSON readers do, instead of
  being rejected.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the quality gate depends on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _ship_to_local_workers(spark)
    return spark


_shipped: set[int] = set()


def _ship_to_local_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    On a cluster the package is installed on the executors (or passed with
    ``--py-files``). A local session started from another working directory has
    workers that cannot import it, so the package is zipped once per context and
    added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or id(sc) in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="telegate-py-"), "telegate.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(id(sc))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be present and point at shared storage; the
    session's checkpoint folder (for ``DataFrame.checkpoint``) is set to it when
    not set yet. Only a local-mode session without it gets a fresh folder of its
    own, as tests do.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root and not current:
        sc.setCheckpointDir(root)
    if not root:
        root = current
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    root = tempfile.mkdtemp(prefix="telegate-")
    sc.setCheckpointDir(root)
    return root


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return f"{root}/telegate/{name}-{uuid.uuid4().hex[:12]}"
