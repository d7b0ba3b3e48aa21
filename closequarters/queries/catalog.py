"""Registry of predefined queries by name, built from the public functions of this package's query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closequarters.queries import (
    cleaning,
    detection,
    encounters,
    estimates,
    models,
    quality,
    storage,
    streams,
    traffic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        detection,
        cleaning,
        quality,
        encounters,
        traffic,
        storage,
        streams,
        estimates,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
