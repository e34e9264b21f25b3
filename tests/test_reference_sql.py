"""Every job with reference SQL returns the same multiset of rows as DuckDB on the same tables."""

import pytest

from shopworks.jobs import build, io, landing, loads, metrics, models, quality, streams
from shopworks.jobs.reference_sql import reference_queries
from tests.compare import compare
from tests.conftest import data_dir

MODULES = [models, metrics, io, quality, landing, build, loads, streams]
SQL = reference_queries()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(n for n in SQL if job(n) is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    got, want = compare(job(name)(spark, root), SQL[name], root)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
