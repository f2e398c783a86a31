"""Whole jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

Reference SQL for DuckDB sits beside a job's module as `<job>.sql`, read by
`larder.plans.sql_text`; tests compare each job with it.
"""
from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_text(name: str) -> str:
    """The reference SQL of job `name` (searched in each plan package)."""
    for sub in sorted(os.listdir(_HERE)):
        path = os.path.join(_HERE, sub, f"{name}.sql")
        if os.path.isfile(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    raise KeyError(name)


def sql_names() -> list[str]:
    names = []
    for sub in sorted(os.listdir(_HERE)):
        d = os.path.join(_HERE, sub)
        if os.path.isdir(d):
            names += [f[:-4] for f in sorted(os.listdir(d)) if f.endswith(".sql")]
    return names
