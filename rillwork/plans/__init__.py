"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each module has a companion `<module>_sql` with reference DuckDB queries for its default results.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported through `__all__` by this package's modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        jobs |= {name: getattr(module, name) for name in getattr(module, "__all__", ())}
    return jobs
