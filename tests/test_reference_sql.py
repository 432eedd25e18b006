"""Views and reports compared with plain SQL statements of their rules.

The SQL runs in DuckDB over the same Parquet tables; it uses naive LIKE joins
where the library blocks, so both must agree row for row.
"""

import os

import pytest

from atlasgraph import jobs
from atlasgraph.plans.sql import available, reference_sql

from oracle import compare, duck_connect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_equals_its_statement(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    ok, msg = compare(getattr(jobs, name)(spark, location), duck_connect(location), reference_sql(name))
    assert ok, msg
