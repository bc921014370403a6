"""Job discovery. A job is a public function whose required parameters are ``(spark, source_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "history",
    "jobs",
    "matching",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for module_name in _iter_job_modules():
        for name, member in vars(importlib.import_module(module_name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_name
                and _is_job(member)
            ):
                jobs[name] = member
    return jobs


def _iter_job_modules() -> Iterator[str]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"floorcost.{name}")
        yield from (
            m.name
            for m in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        )


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
