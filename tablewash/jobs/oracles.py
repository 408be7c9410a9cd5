"""DuckDB SQL that states what a job returns, one ``.sql`` file per job.

Each file sits beside the job code, is named for the query it describes and
reads the tables as views named after them. Tests run the SQL over the same
Parquet files and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
