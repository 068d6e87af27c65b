"""Spark session defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM doesn't JIT-compile methods above this size, and 79 rules in one generated method exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "bootroom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
