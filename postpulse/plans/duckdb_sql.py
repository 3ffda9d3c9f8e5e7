"""DuckDB SQL for queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file computes, in DuckDB's dialect over the input
tables registered as views under their names, what the Spark job of the same
name returns.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Jobs that write the extracted posts to a file and read them back return these posts unchanged.
ROUND_TRIPS = {name: "extract_posts" for name in ("read_posts_file", "write_posts_csv", "write_posts_json")}


def load_duckdb_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that plain SQL can state."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return texts | {name: texts[same] for name, same in ROUND_TRIPS.items()}
