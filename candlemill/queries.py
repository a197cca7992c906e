"""The index of the ready-made queries: functions of a session and a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import queries as analytics
from candlemill.models import queries as models
from candlemill.plans import queries as jobs
from candlemill.quality import queries as quality
from candlemill.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Every public function of a package's ``queries`` module, by name."""
    return {
        name: function
        for module in (jobs, streams, quality, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
