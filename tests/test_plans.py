"""Physical plans: scans read only the columns a job uses, and lookups are broadcast."""

from __future__ import annotations

import re

from valuator.plans import exploration


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_projection_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(exploration.column_project(spark, sf001), capsys)
    schemas = _read_schemas(plan)
    assert schemas and all(sorted(f.split(":")[0] for f in s.split(",")) == ["date", "id", "price", "zipcode"] for s in schemas)


def test_walkthrough_broadcasts_ranks_and_prunes(spark, sf001, capsys):
    plan = _plan(exploration.zip_rank_age_walkthrough(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for schema in _read_schemas(plan):
        assert "sqft_living" not in schema and "loaded_at" not in schema


def test_zip_means_aggregate_partially(spark, sf001, capsys):
    plan = _plan(exploration.group_mean(spark, sf001), capsys)
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan
