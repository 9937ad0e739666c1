"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairsignal.plans import (
    evaluation,
    events,
    features,
    feed,
    labels,
    risk,
    streams,
    training,
)
from pairsignal.settings import Lookback

MODULES = (feed, events, features, labels, training, risk, evaluation, streams)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, lookback: Lookback
) -> DataFrame:
    """Run a query by name. ``lookback`` is ignored for queries that don't filter by date."""
    query = QUERIES[name]
    query_kwargs = (
        {"lookback": lookback}
        if "lookback" in inspect.signature(query).parameters
        else {}
    )
    return query(spark, data_dir, **query_kwargs)
