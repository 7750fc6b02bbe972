"""Catalog of predefined queries, keyed by name."""

import inspect

from quotemill.queries import (
    archive,
    datasets,
    events,
    files,
    forecasts,
    indicators,
    signals,
    training,
)

QUERIES = {
    name: function
    for module in (
        files,
        indicators,
        signals,
        datasets,
        forecasts,
        training,
        archive,
        events,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
