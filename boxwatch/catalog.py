"""Job discovery for the CLI and for schedulers.

A job is a public function whose first parameters are `spark` and `data_dir` and that returns a
DataFrame. Jobs defined in `plans`, `streaming` or `models` are discovered automatically.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from boxwatch import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after `spark` and `data_dir`, all of which have defaults."""
    return list(inspect.signature(job).parameters.values())[2:]


def _is_job(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
