"""What each job returns, stated in DuckDB SQL over views named like the tables.

The statements say plainly, and by brute force, what the jobs compute by cleverer means. They are
the tests' yardstick and a readable specification, and are not meant for large data.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """The jobs that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(job: str) -> str:
    """The complete statement for a job."""
    return prepend_shared_ctes((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Put the tables of ``shared/`` that a query reads, directly or not, in front of it."""
    shared = {
        path.stem: path.read_text(encoding="utf-8")
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    needed: dict[str, str] = {}

    def add_sources_of(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", text):
            if name in shared and name not in needed:
                add_sources_of(shared[name])
                needed[name] = f"{name} AS (\n{shared[name]})"

    add_sources_of(query)
    definitions = ",\n".join(needed.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if needed else query
