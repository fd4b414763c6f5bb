"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from footfall.queries import (
    audits,
    conversion,
    estimates,
    funnels,
    loads,
    predictions,
    revenue,
    streams,
    tables,
    visitors,
)

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = discover_queries(
    loads,
    tables,
    conversion,
    funnels,
    revenue,
    visitors,
    audits,
    estimates,
    streams,
    predictions,
)
