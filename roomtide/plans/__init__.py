"""Named jobs that run on the standard tables in a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A module's ``_sql``
counterpart holds unoptimised DuckDB reference queries; the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

JOB_MODULES = (
    "files",
    "alignment",
    "profiling",
    "series",
    "building",
    "preparation",
    "training",
    "evaluation",
    "delivery",
    "live",
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by job name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
