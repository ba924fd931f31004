"""SparkSession setup with recommended defaults. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Memory settings and the default master come from spark-submit."""
    builder = SparkSession.builder.appName("ebbline").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings within a block. On exit, restore only those this call changed."""
    originals = {
        name: current
        for name in settings
        if (current := spark.conf.get(name)) != settings[name]
    }
    try:
        for name in originals:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)
