"""Reference DuckDB SQL that defines each job's expected rows, without the job's optimizations.

Each statement is named after its job and stored in the adjacent `sql` directory. The tests compare
their results. Shared subqueries are stored in `plans/sql/shared` and referenced as `$name`.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def sql_statements() -> dict[str, str]:
    """Return SQL statements by job name. Each input table must exist as a view of the same name."""
    plans_dir = files("slopefit.plans") / "sql"
    streaming_dir = files("slopefit.streaming") / "sql"
    subqueries = {
        name: f"(\n{sql})"
        for name, sql in _read_sql_files(plans_dir / "shared").items()
    }

    def expand_subqueries(sql: str) -> str:
        template = Template(sql)
        names = template.get_identifiers()
        return template.substitute(
            {name: expand_subqueries(subqueries[name]) for name in names}
        )

    statements = _read_sql_files(plans_dir) | _read_sql_files(streaming_dir)
    return {name: expand_subqueries(statements[name]) for name in sorted(statements)}
