"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import pkgutil

import pytest

import pedalgrid
from pedalgrid.plans.presence import map_snapshot
from pedalgrid.plans.presence_sql import MAP_SNAPSHOT
from tests.support import assert_rows_equal, at


def _discover_jobs_with_sql():
    for module_info in pkgutil.walk_packages(pedalgrid.__path__, "pedalgrid."):
        if module_info.name.endswith("_sql"):
            job_module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.isupper()
                    and callable(job := getattr(job_module, name.lower(), None))
                    and job is not map_snapshot
                ):
                    yield pytest.param(job, query, id=job.__name__)


@pytest.mark.parametrize(("job", "query"), list(_discover_jobs_with_sql()))
def test_job_matches_reference_sql(data, job, query):
    actual, expected = data.run(job), data.sql(query)
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("moment", [str(at(604.999999)), str(at(605))])
def test_snapshot_timestamp_is_inclusive(data, moment):
    assert_rows_equal(
        data.run(map_snapshot, moment=moment),
        data.sql(MAP_SNAPSHOT.replace("2025-03-20 17:30:00", moment)),
    )
