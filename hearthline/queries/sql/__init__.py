"""Reference DuckDB SQL for the queries, used by the tests to validate the Spark results.

A statement can read the loaded tables and reference any view in ``views/`` by its file name. The ``{{name}}``
placeholder expands to the contents of ``snippets/<name>.sql``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql`` as a single statement, prepending the views it references as CTEs."""
    view_paths = {
        path.stem: path
        for base_dir in (SQL_DIR, sql_dir)
        for path in base_dir.glob("views/*.sql")
    }
    referenced_views: dict[str, str] = {}

    def load_with_dependencies(path: Path) -> str:
        sql = _expand_snippets(path)
        for table_name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if table_name in view_paths and table_name not in referenced_views:
                referenced_views[table_name] = load_with_dependencies(
                    view_paths[table_name]
                )
        return sql

    body = load_with_dependencies(sql_dir / f"{name}.sql")
    ctes = ",\n".join(f"{view} AS (\n{sql})" for view, sql in referenced_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if referenced_views else body


def _expand_snippets(path: Path) -> str:
    def load_snippet(match: re.Match) -> str:
        return _expand_snippets(SQL_DIR / "snippets" / f"{match[1]}.sql").strip()

    return re.sub(r"\{\{(\w+)\}\}", load_snippet, path.read_text())
