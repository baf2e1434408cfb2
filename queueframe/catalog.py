"""Catalog of built-in jobs: every public function in the package that takes `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "sinks",
    "operators",
    "payloads",
    "streaming",
    "reports",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the built-in jobs and return them keyed by name, in package order."""
    jobs_by_name = {}
    for package in (
        importlib.import_module(f"queueframe.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs_by_name[name] = function
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"]
        and signature.return_annotation == DataFrame.__name__
    )
