"""Every query with reference SQL returns the SQL's rows (DuckDB over the same tables)."""

import pytest

from fabline.plans.sql import oracle_cases, run_reference
from tests.compare import assert_same_rows, rows_of_pandas, rows_of_spark

CASES = oracle_cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, job, folder):
    from tests.conftest import data_root
    import os
    root = os.path.join(data_root(), folder)
    got_df = job(spark, root)
    want = run_reference(root, sql)
    assert list(want.columns) == got_df.columns, f"{list(want.columns)} != {got_df.columns}"
    assert_same_rows(rows_of_spark(got_df), rows_of_pandas(want, got_df.columns))
