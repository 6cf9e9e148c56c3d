"""Reference implementations of each job in plain DuckDB SQL over the source tables.

The `.sql` files live next to the jobs. They define the expected output as simply as possible,
ignoring scalability, and the tests compare the jobs against them. A file declares dependencies
on other files with a `-- uses: first, second` comment.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_query(name: str) -> str:
    """Build a self-contained query for the named file, including its dependencies as CTEs."""
    files, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
