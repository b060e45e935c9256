"""Loader for the DuckDB statements stored next to the queries.

A file can declare dependencies on its first line with ``-- uses: a, b``. These are included as named CTEs.
"""

from collections.abc import Collection
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_statements(
    *extra_folders: Path, given: Collection[str] = ()
) -> dict[str, str]:
    """Return every statement keyed by file stem, with its dependencies included as CTEs.

    Dependencies listed in ``given`` are not included and must exist as tables.
    """
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def resolve_ctes(name: str) -> list[str]:
        header = sql_by_name[name].partition("\n")[0]
        declared_deps = (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else []
        )
        required_deps = [
            dep for dep in map(str.strip, declared_deps) if dep not in given
        ]
        return list(
            dict.fromkeys(
                [*(cte for dep in required_deps for cte in resolve_ctes(dep)), name]
            )
        )

    def build_statement(name: str) -> str:
        cte_definitions = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {cte_definitions}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
