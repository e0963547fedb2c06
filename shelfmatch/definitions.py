"""Reference SQL for the jobs, in the DuckDB dialect.

The queries are stored in the ``sql`` directory next to each job's module and read the input tables
by name. They favour clear correctness over speed, and the tests compare job output against them.
Jobs that cannot be expressed in SQL have no reference query.
"""

from collections.abc import Sequence
from importlib import resources

_PACKAGES = ("shelfmatch.plans", "shelfmatch.streaming")


def sql_definitions(packages: Sequence[str] = _PACKAGES) -> dict[str, str]:
    """Load the available reference queries, keyed by job name."""
    files = [
        file for name in packages for file in (resources.files(name) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
