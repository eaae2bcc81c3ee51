"""Look up the predefined plans by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import insights, metrics, source, streams, warehouse

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in (source, warehouse, metrics, insights, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's DuckDB reference query, or ``None`` for estimates and models."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)
