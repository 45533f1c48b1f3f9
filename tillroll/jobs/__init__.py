"""Built-in jobs. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The files in ``sql`` are reference implementations in plain DuckDB SQL, and the tests compare job output against them.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: this package's public functions whose first parameters are ``spark`` and ``data_dir``."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
