"""Job registry used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    anomalies,
    customers,
    dashboard,
    end_to_end,
    merges,
    preparation,
    reports,
    rules,
    segments,
    store,
    streams,
    synthetic,
    trends,
)

_MODULES = (
    end_to_end,
    store,
    preparation,
    reports,
    trends,
    customers,
    rules,
    anomalies,
    segments,
    dashboard,
    merges,
    streams,
    synthetic,
)

# These jobs write only a model or summary to their output folder. Saving the result rows is up to the caller.
_JOBS_WITHOUT_STORED_RESULT = (
    anomalies.score_new_purchases,
    anomalies.holdout_detection,
    anomalies.planted_spike_recall,
    customers.lapse_risk,
    segments.place_buyers_in_segments,
    trends.approx_unique_customers,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_outputs(job: Callable) -> bool:
    """Return whether the job writes its own outputs, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def stores_result(job: Callable) -> bool:
    """Return whether the outputs written by the job already include the result it returns."""
    return writes_outputs(job) and job not in _JOBS_WITHOUT_STORED_RESULT
