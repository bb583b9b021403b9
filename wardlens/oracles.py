"""DuckDB SQL that states what some queries return, for checking them.

Each ``.sql`` file beside the code it checks is named for what it computes;
the views it reads carry the warehouse table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_files() -> dict[str, Path]:
    """Query name to its SQL file, for every ``*.sql`` file in the package."""
    return {path.stem: path for path in sorted(_HERE.rglob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    return {name: path.read_text() for name, path in oracle_files().items()}
