"""Reference implementations of the named queries in DuckDB SQL.

The statements favor clarity over scalability, and the tests compare the Spark results against
them. Each is stored in the ``sql`` folder next to its query and may use the CTEs in ``common.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_queries() -> dict[str, str]:
    """Map each query name to a self-contained statement over views named after the input tables."""
    common_sql = (_PACKAGE_DIR / "common.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{common_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
