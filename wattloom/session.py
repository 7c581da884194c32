"""Spark session setup for the CLI. The library itself works with any session and never changes its configuration."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "wattloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless ``settings`` overrides them."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
