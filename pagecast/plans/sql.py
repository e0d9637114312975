"""Reference SQL of the packaged jobs, for checking them against an independent engine.

Each ``<query>.sql`` file beside the jobs states in DuckDB SQL, over the feed's tables registered
as views under their own names, what the job of that name returns.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
