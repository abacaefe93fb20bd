"""Registry of all queries that run against a snapshot folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchlake.analytics import queries as analytics
from pitchlake.models import queries as models
from pitchlake.plans import queries as plans
from pitchlake.quality import queries as quality
from pitchlake.streaming import queries as streaming

# Each public function defined in these modules is a query that takes a SparkSession and a folder.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, streaming, quality, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
