"""Job discovery: every public function defined in one of the job modules is registered as a job."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from wattmill.plans import (
    agreements,
    billing,
    consumption,
    ledger,
    loading,
    models,
    portfolio,
    publishing,
    quality,
    series,
    storage,
    streams,
)

_MODULES = (
    publishing,
    loading,
    ledger,
    storage,
    quality,
    agreements,
    portfolio,
    consumption,
    billing,
    series,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for a job with its default parameters, or None if it has none."""
    sql_module_name = f"{all_jobs()[job_name].__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job_name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
