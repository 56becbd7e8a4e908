"""Reference DuckDB queries that reproduce the job results from the fleet tables.

Each file is named after a job or a shared subquery. A `{{name}}` placeholder expands to the query
in the file of that name.
"""

import re
from importlib.resources import files


def has_reference_sql(name: str) -> bool:
    """Return whether a reference query exists for the named job."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the named job's reference query. It assumes default options and the UTC time zone."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
