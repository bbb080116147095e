"""Every job that has reference SQL beside it must return what the SQL returns.

A job ``name`` in a jobs module is paired with the constant ``NAME_SQL`` in
the same module. Both run on the sf0.01 tables and on the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from attendance.plans import analysis, changes, ingest, models, profiling, streams
from tests.compare import assert_same, duck

MODULES = [models, profiling, analysis, changes, ingest, streams]


def _pairs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid).execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir).execute(sql).fetchdf())
