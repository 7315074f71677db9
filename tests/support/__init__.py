"""Helpers for building test inputs and comparing results."""

# Disable partition coalescing and broadcast joins so small tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
