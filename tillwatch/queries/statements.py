"""Plain DuckDB SQL that states what each query returns; the tests compare the two.

``sql/<query>.sql`` is written over the processor's tables. ``${name}`` in it stands for another
query's statement, or for a shared one in ``sql/shared``, as a subquery.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The complete statement of a query or of a shared part."""
    (path,) = _SQL_DIR.glob(f"**/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}", lambda use: f"(\n{load_sql(use[1])})", path.read_text("utf-8")
    )
