"""Physical plan checks: pushdown, pruning, no pair-producing joins, Python only where needed."""

import os

import pytest

from fabline.plans import capability, equipment, operations, process_log, quality
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.001")


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_kinds_reach_the_scan(spark):
    p = plan_of(operations.operation_wait_times_job(spark, ROOT))
    assert "LessThanOrEqual(entry_date,2024-01-25)" in p
    assert "In(kind, [COMP,OPST])" in p


def test_waits_match_starts_and_completions_in_one_scan(spark):
    p = plan_of(operations.operation_wait_times_job(spark, ROOT))
    assert p.count("FileScan") == 1 and "Join" not in p


def test_waits_read_only_needed_columns(spark):
    p = plan_of(operations.operation_wait_times_job(spark, ROOT))
    for col in ("remark", "operator_id", "loaded_at"):
        assert f"{col}:" not in p.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [operations.operation_wait_times_job, operations.prior_completion_for_each_start_job,
                                 equipment.equipment_sessions_job, equipment.concurrent_unit_passes_job,
                                 process_log.first_pass_per_unit_job, quality.latest_verdict_job])
def test_no_pair_producing_joins(spark, job):
    p = plan_of(job(spark, ROOT))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_python_runs_only_for_file_parsing(spark):
    assert "MapInPandas" in plan_of(capability.panel_capability_job(spark, ROOT))
    for job in (process_log.first_pass_per_unit_job, operations.operation_wait_times_job,
                equipment.parameter_summary_job, quality.latest_verdict_job):
        p = plan_of(job(spark, ROOT))
        assert "Python" not in p and "MapInPandas" not in p and "ArrowEval" not in p


def test_file_parse_happens_once_per_query(spark):
    p = plan_of(capability.panel_capability_job(spark, ROOT))
    assert p.count("MapInPandas") == 1


def test_first_pass_combines_map_side(spark):
    p = plan_of(process_log.first_pass_per_unit_job(spark, ROOT))
    assert "partial_min" in p
