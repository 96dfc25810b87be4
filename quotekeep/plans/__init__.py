"""Named queries. Each is a function of a session and a data folder that returns a DataFrame.

A query wires the library's jobs to the datasets in the folder. Those that store something do so in a
new workspace and return what they stored; the data folder is never written to. Dates, markets and
the like are keyword arguments.

Beside each module, ``<module>_sql`` states the same results in DuckDB's SQL, under the queries' names
in upper case. The tests hold the two against each other.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotekeep.plans import analytics, jobs, models, quality, streams, warehouse

MODULES = (jobs, warehouse, quality, analytics, models, streams)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by its name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
