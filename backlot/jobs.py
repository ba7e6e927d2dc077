"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from backlot import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, source, ...) -> DataFrame`` functions in the batch and streaming packages by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(name, member, module_info.name)
            }
    return dict(sorted(jobs.items()))
