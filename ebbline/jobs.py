"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbline.plans import (
    browsing,
    cleaning,
    deployed,
    features,
    ingestion,
    lifecycle,
    monitoring,
    profiling,
    segmentation,
    training,
)
from ebbline.streaming import current, loading, monitors

_MODULES = (
    ingestion,
    cleaning,
    browsing,
    profiling,
    segmentation,
    monitoring,
    lifecycle,
    features,
    training,
    deployed,
    loading,
    current,
    monitors,
)


def _is_job(name: str, member: object) -> bool:
    """Check for a public function whose first two parameters are ``spark`` and ``data_dir``."""
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member) and member.__module__ == module.__name__
}
