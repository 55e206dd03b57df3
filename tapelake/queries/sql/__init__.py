"""DuckDB SQL reference implementations that the tests compare query results against.

Each file is named after the result it computes. It can read the landing inputs as views of the
same name, and any files declared as dependencies after `-- uses:` on its first line. To apply
another file's logic to different inputs, use `${name}` to inline that file's SQL.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

FOLDER = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_statements(*folders: Path) -> dict[str, str]:
    """Load each SQL file in `folders` (default: this package) as a standalone statement."""
    files = (
        path for folder in folders or (FOLDER,) for path in sorted(folder.glob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        first_line = sql_by_name[name].partition("\n")[0]
        dependencies = (
            first_line.removeprefix(_USES_DIRECTIVE)
            if first_line.startswith(_USES_DIRECTIVE)
            else ""
        )
        graph = {name: dependencies.replace(",", " ").split()}
        for dependency in graph[name]:
            graph |= build_dependency_graph(dependency)
        return graph

    def build_statement(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        ctes = re.sub(r"\$\{(\w+)}", lambda match: sql_by_name[match[1]], ctes)
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
