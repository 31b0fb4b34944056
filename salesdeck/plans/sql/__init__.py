"""DuckDB SQL restating what a job returns, one file per job, over views
named after the landed tables. Tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
