"""Reference SQL kept beside the jobs it describes.

Each ``.sql`` file states, in plain SQL over the source tables registered as
views under their own names, what one job returns. Tests run it on DuckDB and
compare it with the Spark job. Parameters are written ``${name}``; ``None``
becomes ``NULL``.
"""

from __future__ import annotations

from importlib import resources
from string import Template


class Raw(str):
    """SQL text inserted as it is, e.g. another reference query used as a subquery."""


def _literal(value: object) -> str:
    if isinstance(value, Raw):
        return str(value)
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def reference_sql(package: str, name: str, **params: object) -> str:
    """The SQL text ``<name>.sql`` of ``package`` with its parameters filled in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql = Template(text).safe_substitute({k: _literal(v) for k, v in params.items()})
    if "${" in sql:
        raise KeyError(f"{name}.sql needs a parameter that was not given")
    return sql
