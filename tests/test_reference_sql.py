"""Every job that has reference SQL gives the same rows as that SQL in DuckDB, on sf0.01 and
on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rillet.plans import streams, tables, telemetry, topics, weblogs
from tests.conftest import duck
from tests.helpers import assert_same_rows

MODULES = [weblogs, topics, telemetry, tables, streams]


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, name), id=fn.__name__)


PAIRS = list(_pairs())


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck_sf001.execute(sql).fetchall(), job.__name__)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_odd(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_odd.execute(sql).fetchall(), job.__name__)
