"""Registry of all queries, keyed by name."""

import inspect

from shoptrail.queries import (
    feeds,
    logins,
    marketing,
    orders,
    shoppers,
    traffic,
    trending,
)

QUERIES = {
    name: query
    for package in (feeds, traffic, trending, shoppers, marketing, logins, orders)
    for name, query in inspect.getmembers(package, inspect.isfunction)
    if query.__module__ == package.__name__ and not name.startswith("_")
}
