"""Every operator with a reference SQL statement returns exactly what the statement returns."""

import os

import pytest

from compare import compare
from tradesentry.operators import reference_sql, reference_sql_names
from tradesentry.plans import catalog

ORDERED = {"trades_for_day"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(getattr(catalog, name)(spark, data_dir), data_dir, reference_sql(name), ordered=name in ORDERED)
    assert not problems, problems
