"""Spark settings for running the jobs on a large cluster.

The plans rely on adaptive execution: it coalesces small shuffle partitions,
splits skewed join partitions (a hot meter or region), and picks broadcast
joins from measured sizes.  Shuffle partitions are sized from the input volume
so each holds about ``target_partition_bytes``; stateful streams keep their
state in RocksDB so it can exceed executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def cluster_conf(
    input_bytes: int,
    target_partition_bytes: int = 256 * MIB,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Session settings for jobs reading about ``input_bytes`` of landed data."""
    partitions = max(min_partitions, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Remove checkpoint files (upserts, k-means steps) once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(builder: SparkSession.Builder, conf: dict[str, str]) -> SparkSession.Builder:
    """Applies ``conf`` to a session builder."""
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
