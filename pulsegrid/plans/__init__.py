"""The named jobs.  Each public job is a function of ``(spark, tables_dir)``
that reads the input tables of ``tables_dir`` and returns its result as a
DataFrame; jobs that store tables take an optional output folder and default
to a fresh folder below ``spark.checkpoint.dir``.

Some jobs carry a DuckDB statement of what they compute, in a ``.sql`` file of
the same name beside the module; ``reference_sql`` returns it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement describing job ``name``'s result, over views named
    after the input tables.  ``{other}`` in a file stands for the statement of
    the job ``other``, as a subquery."""
    return with_statements(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def with_statements(text: str) -> str:
    """``text`` with every ``{job}`` replaced by that job's statement."""
    return re.sub(r"\{([a-z][a-z0-9_]*)\}", lambda m: f"({reference_sql(m[1]).rstrip()}\n)", text)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
