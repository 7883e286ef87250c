"""The queries restated in plain DuckDB SQL, as independent definitions to test them against.

Each file in `sql/` is one SELECT over the tables of a data folder. It may use another file's result by
that file's name. Files in `sql/parts/` are building blocks without a query of their own.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """The queries that have a restatement."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def build_query(name: str) -> str:
    """The SQL of one file, preceded by all that it builds on as common table expressions."""
    files = {path.stem: path for path in SQL_DIR.rglob("*.sql")}
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        text = files[step].read_text(encoding="utf-8").strip()
        for used in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if used in files and used not in steps:
                include(used)
        steps[step] = text

    include(name)
    definitions = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text}\n)" for step, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
