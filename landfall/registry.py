"""Discover this package's jobs and look them up by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "landfall.streaming.jobs",
    "landfall.plans.webhooks.jobs",
    "landfall.plans.alerts.jobs",
    "landfall.plans.archive.jobs",
    "landfall.plans.delivery.jobs",
    "landfall.plans.attendance.jobs",
    "landfall.plans.recruiting.jobs",
    "landfall.plans.monitoring.jobs",
)


def discover_jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in map(import_module, modules)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
