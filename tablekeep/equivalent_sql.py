"""Reference queries in DuckDB SQL, used to validate job output."""

from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(job: Callable) -> str | None:
    """Return the query in `sql/<job name>.sql` next to the job's module, or None if there is no such file.

    The query references the input tables by name and assumes the job's default parameters.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql" if package else None
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )
