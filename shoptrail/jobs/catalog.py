"""Registry of all jobs, keyed by name."""

import inspect

from shoptrail.jobs import (
    feeds,
    logins,
    marketing,
    orders,
    scoring,
    site,
    traffic,
    trending,
    upkeep,
)

JOBS = {
    name: job
    for module in (
        feeds,
        traffic,
        site,
        trending,
        marketing,
        logins,
        orders,
        upkeep,
        scoring,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
