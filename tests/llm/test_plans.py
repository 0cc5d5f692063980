"""Test physical plan properties that matter at scale but are not observable on small datasets."""

import re

import pytest

from ordermill.llm import queries
from tests.test_plans import get_query_plan

# Expected (shuffles, Python evaluation nodes) in the final, lazily evaluated part of each query.
# One shuffle in benchmark_overlap builds the prefilter and only involves the benchmark data.
EXPECTED_PLAN_COUNTS = {
    "deduplicated_lines": (0, 0),
    "toxicity_scores": (0, 1),
    "near_duplicates": (0, 0),
    "quality_verdicts": (0, 1),
    "source_mix": (0, 0),
    "benchmark_overlap": (2, 0),
    "identified_languages": (0, 0),
    "declared_licenses": (3, 0),
}


@pytest.mark.parametrize("name", EXPECTED_PLAN_COUNTS)
def test_shuffle_python_eval_and_text_scan_counts(spark, data_root, name):
    plan = get_query_plan(getattr(queries, name)(spark, str(data_root / "sf0.001")))
    assert (
        len(re.findall(r"\bExchange", plan)),
        len(re.findall("EvalPython|InArrow", plan)),
    ) == EXPECTED_PLAN_COUNTS[name]
    assert plan.count("text:string") <= 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["benchmark_overlap", "declared_licenses"])
def test_ngram_generation_and_join_share_one_codegen_stage(spark, data_root, name):
    result_df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    result_df.collect()
    plan_above_scan = get_query_plan(result_df).partition("text:string")[0]
    nodes = plan_above_scan[
        plan_above_scan.rindex("*(", 0, plan_above_scan.rindex("BroadcastHashJoin")) :
    ].splitlines()[:-1]
    assert len({re.search(r"\*\(\d+\)|$", node)[0] for node in nodes}) == 1
    assert any("Generate" in node for node in nodes)
