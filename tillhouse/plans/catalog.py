"""Discover the available reports and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``."""
    reports_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                reports_by_name[name] = function
    return reports_by_name
