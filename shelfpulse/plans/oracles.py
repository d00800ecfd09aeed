"""DuckDB SQL stating the results of the table-only jobs, used to test them.

Each ``sql/<name>.sql`` computes the job of that name over the raw tables
registered as views under their own names.  ``{{other}}`` inside a file
stands for the SQL of ``sql/other.sql`` as a subquery.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def oracle(name: str) -> str:
    """The SQL of one job with its references expanded."""
    return _REF.sub(lambda m: oracle(m.group(1)), _raw(name)).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {n: oracle(n) for n in names}
