"""Where jobs keep the layers they write when the caller names no location.

Stored layers must live on storage every executor sees. The cluster names
that storage in ``spark.checkpoint.dir``; a job reads the setting from the
session and creates one fresh folder under it per run. Only a local-mode
session without the setting (a laptop or a test) gets a private temporary
folder, registered as the session's checkpoint folder so later calls agree.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster provides for checkpoints and work tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder visible "
            "to every executor for their work tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run's tables."""
    return posixpath.join(shared_root(spark), "tarmac", f"{label}-{uuid.uuid4().hex}")


def layer_paths(run_dir: str) -> dict[str, str]:
    """Locations of every stored table of a refresh under one folder."""
    return {
        "bronze": posixpath.join(run_dir, "bronze"),
        "silver": posixpath.join(run_dir, "silver"),
        "report_sums": posixpath.join(run_dir, "gold", "_report_sums"),
        "airline_performance": posixpath.join(run_dir, "gold", "airline_performance"),
        "delay_causes": posixpath.join(run_dir, "gold", "delay_causes"),
        "airport_rankings": posixpath.join(run_dir, "gold", "airport_rankings"),
        "yearly_trends": posixpath.join(run_dir, "gold", "yearly_trends"),
    }
