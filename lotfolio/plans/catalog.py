"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotfolio.plans import (
    accounts,
    ledgers,
    lots,
    metals,
    names,
    portfolio,
    shares,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (portfolio, metals, ledgers, lots, accounts, names, shares, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
