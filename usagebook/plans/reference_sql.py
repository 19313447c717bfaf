"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside this module computes, over the stored tables
registered as views under their own names, the same rows as the Spark job of
that name with its default parameters. ``{<job>}`` in a file stands for the SQL
of another job. Tests run both and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(job: str) -> str:
    text = resources.files(__package__).joinpath(f"{job}.sql").read_text()
    return re.sub(r"\{([a-z]\w*)\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
