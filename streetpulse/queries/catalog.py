"""Registry of all built-in queries, keyed by name."""

import inspect

from streetpulse.queries import (
    edges,
    ingest,
    learning,
    routing,
    streams,
    tracks,
    traffic,
)

QUERIES = {
    name: query
    for module in (ingest, edges, tracks, traffic, routing, streams, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
