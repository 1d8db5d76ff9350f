"""Where a run writes: a lake root of layer folders and catalog namespaces.

The root is an argument everywhere.  Jobs started without one take a fresh
folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``),
which every executor can reach; a machine-local temporary folder would not be.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set: give the job an explicit lake root, "
            "or configure a shared checkpoint directory for the cluster"
        )
    return configured.rstrip("/")


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run under the shared directory."""
    return posixpath.join(shared_dir(spark), "meterlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written_back(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that later joins are planned from its real size."""
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """Layer locations under ``root`` and catalog namespaces named ``{prefix}_{layer}``."""

    root: str
    prefix: str = "electricity"

    def path(self, layer: str, table: str) -> str:
        return posixpath.join(self.root.rstrip("/"), layer, table)

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    @staticmethod
    def fresh(spark: SparkSession, purpose: str, prefix: str | None = None) -> "Lake":
        """A lake in a new run folder; the namespace prefix is unique to the run too."""
        run = fresh_run_dir(spark, purpose)
        tag = posixpath.basename(run).replace("-", "_")
        return Lake(run, prefix or f"ml_{tag}")
