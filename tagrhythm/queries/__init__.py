"""Predefined queries. Each takes ``(spark, data_dir)``, optionally ``settings``, and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that write output use
a scratch folder and return the data read back from it; use ``tagrhythm.plans`` or the command line to
write to persistent storage.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagrhythm.queries import (
    curves,
    diagnostics,
    features,
    feed,
    models,
    payloads,
    preparation,
    publishing,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        publishing,
        curves,
        reports,
        models,
        features,
        preparation,
        diagnostics,
        payloads,
        feed,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
