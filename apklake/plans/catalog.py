"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from apklake.plans import (
    analyses,
    ingest,
    learning,
    service,
    signing,
    steps,
    streams,
    studies,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: plan
        for module in (
            analyses,
            ingest,
            signing,
            service,
            studies,
            streams,
            learning,
            steps,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
