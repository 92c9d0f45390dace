"""Job registry: every public function that takes a session and a source and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    adhoc,
    analysis,
    dashboards,
    estimates,
    exploration,
    incremental,
    ingestion,
    layers,
    macro,
    modelling,
    publishing,
    refresh,
    reporting,
    rules,
)
from riskloom.streaming import complaints, portfolio

type Job = Callable[..., DataFrame]

_MODULES = (
    refresh,
    ingestion,
    exploration,
    rules,
    macro,
    layers,
    publishing,
    reporting,
    dashboards,
    analysis,
    adhoc,
    estimates,
    modelling,
    incremental,
    complaints,
    portfolio,
)


def _discover_jobs(module: ModuleType) -> list[Job]:
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    ]


JOBS: dict[str, Job] = {
    job.__name__: job for module in _MODULES for job in _discover_jobs(module)
}
