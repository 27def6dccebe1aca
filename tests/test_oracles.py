"""Every job with a `<NAME>_SQL` constant must match that SQL run by DuckDB.

Runs on the sf0.01 tables and on the odd copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import spendcast.jobs
from tests.compare import assert_same


def _pairs():
    found = []
    for info in pkgutil.iter_modules(spendcast.jobs.__path__):
        module = importlib.import_module(f"spendcast.jobs.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    found.append((name, job, getattr(module, attr)))
    return sorted(found, key=lambda t: t[0])


PAIRS = _pairs()


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, data_dir), sql, data_dir)
