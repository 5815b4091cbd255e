"""Every job with an exact SQL statement of its result equals DuckDB running
that statement on the same tables."""

import pytest

from parity import jobs
from parity.oracles import ORACLE_SQL
from tests.oracle_compare import compare, duck_connection


@pytest.fixture(scope="module")
def duck(sf01):
    return duck_connection(sf01)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, sf01, duck, name):
    ok, msg = compare(getattr(jobs, name)(spark, sf01), duck, ORACLE_SQL[name])
    assert ok, msg
