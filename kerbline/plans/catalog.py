"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbline.plans import audits, checks, ingest, loads, models, reports, streams


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules by name, in pipeline order."""
    return {
        name: plan
        for module in (ingest, checks, loads, audits, reports, models, streams)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan) and plan.__module__ == module.__name__
        if not name.startswith("_")
    }
