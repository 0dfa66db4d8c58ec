"""Each job with reference SQL returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from pitwall import catalog
from tests.compare import duck_rows, reference_sql, same_rows

JOBS = sorted(reference_sql())


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    job = getattr(catalog, name)
    df = job(spark, folder)
    cols, expected = duck_rows(folder, reference_sql()[name])
    assert cols == df.columns
    problems = same_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
