"""Each job against its reference SQL (DuckDB over the same tables).

The odd lake has NULLs, repeated messages and repeated keys; sf0.001 is a
small clean-ish lake. Streaming jobs replay the feed with a restart.
"""

import pytest

from lakewarden.catalog import STREAM_JOBS
from lakewarden.plans.reference_sql import reference_names, reference_sql
from support import assert_same_rows, lake

WITH_SQL = set(reference_names())


@pytest.mark.parametrize("name", sorted(n for n in STREAM_JOBS if n in WITH_SQL))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stream_job_matches_reference(spark, name, folder):
    data_dir = lake(folder)
    assert_same_rows(STREAM_JOBS[name](spark, data_dir), reference_sql(name), data_dir)
