"""Reference implementations of the queries, written in DuckDB SQL over the input tables.

The statements are written for clarity and share no code with the Spark jobs. The tests use them to
compute the jobs' expected results. A file's ``-- uses:`` line lists the files that it depends on.
``{{name}}`` inlines another file's full statement, which then reads the tables in the enclosing scope.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path


def load_definitions(*extra_folders: str) -> dict[str, str]:
    """Return the contents of every SQL file in this package and in ``extra_folders``, keyed by name."""
    folders = map(Path, (*__path__, *extra_folders))
    return {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }


def build_statement(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build a runnable statement for ``name``, with its dependencies as common table expressions."""
    definitions = definitions or load_definitions()
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = (
            " ".join(
                re.findall(r"^-- uses: (.*)$", definitions[cte_name], re.MULTILINE)
            )
            .replace(",", " ")
            .split()
        )
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{definitions[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    expanded_ctes = re.sub(
        r"\{\{(\w+)\}\}", lambda match: build_statement(match[1], definitions), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"
