"""Load the unoptimized DuckDB reference SQL used to validate query results.

The SQL reads each stored log through a view of the same name. A ``${name}`` placeholder expands to
the subquery in ``name.sql``, looked up in the same directory first and then in ``common``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def has_sql(query: Callable) -> bool:
    return (files(query.__module__) / f"{query.__name__}.sql").is_file()


def load_sql(query: Callable) -> str:
    """Load the reference SQL that produces the same rows as the given query function."""
    return _load(query.__module__, query.__name__)


def _load(package: str, name: str) -> str:
    package_path = files(package) / f"{name}.sql"
    common_path = files(__package__) / "common" / f"{name}.sql"
    template = (package_path if package_path.is_file() else common_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{_load(package, match[1])})", template
    )
