"""Session-level settings and the shared work folder.

Jobs that write tables need a folder every executor can reach.  On a cluster that
is the folder named by ``spark.checkpoint.dir``; it is read from the session and
never invented.  Only a local-mode session without that setting (tests, a laptop)
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Ride events carry instants (epoch milliseconds, broker timestamps); hour
    truncation and text parsing of those must not depend on the machine's zone.
    Wall-clock trip times are ``timestamp_ntz`` and are unaffected.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a new temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for written tables"
        )
    root = tempfile.mkdtemp(prefix="fareway-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/fareway/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
