"""Registry of reports and streaming jobs, used by the CLI and for exploring the library."""

import inspect
from collections.abc import Callable, Iterator
from functools import cache
from importlib import import_module
from pkgutil import walk_packages
from typing import Any

from pyspark.sql import DataFrame

from backsight import plans, streaming
from backsight.streaming.job import StreamJob


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for name, function in _iter_public_members(inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, keyed by name."""
    classes = _iter_public_members(inspect.isclass)
    return {
        name: job
        for name, job in classes
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }


def _iter_public_members(predicate: Callable[[Any], bool]) -> Iterator[tuple[str, Any]]:
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), predicate)
            yield from (
                (name, member) for name, member in members if not name.startswith("_")
            )
