"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside a job states in plain SQL what that job
returns, over the source tables registered as views under their own names.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL stored as ``marquee/plans/<name>.sql``.

    A file may use the result of another job as a relation by writing its name
    in braces, as in ``{graded_catalog}``; it is replaced by that job's query.
    """
    text = resources.files("marquee.plans").joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"({sql_text(m[1])})", text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("marquee.plans").iterdir() if p.name.endswith(".sql")
    )
