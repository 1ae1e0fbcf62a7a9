"""Reference SQL definitions of the named queries.

Each package stores them in its `sql` directory, one file per query, in DuckDB's dialect. Jobs never run
them: they specify the expected results as simply as possible, and the tests check the Spark plans against them.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def load_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has none.

    Each `-- include NAME.sql` line is replaced with the contents of that file from the same directory.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_dir = files(package) / "sql"
    sql_file = sql_dir / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: (sql_dir / match[1]).read_text("utf-8"),
        sql_file.read_text("utf-8"),
    )
