"""Every job with reference SQL returns exactly what the SQL returns, on the
regular tables and on the copy with nulls, repeats and odd keys."""

import pytest

from storeworks.plans import catalog
from storeworks.sql import reference_sql

from .compare import assert_same

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(catalog, name)
    assert_same(job(spark, data_dir), data_dir, sql)
