"""Test the physical plans of corpus operators for properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from railweave import parallel
from railweave.llm import license_scan, queries
from railweave.llm.license_scan import scan_licenses
from railweave.llm.license_templates import default_templates
from railweave.llm.quality_rules import DecisionList, filter_by_rules
from railweave.llm.tables import read_corpus_table
from tests.test_physical_plans import plan_of


def licenses(spark, data_dir: str):
    files = read_corpus_table(spark, data_dir, "documents").withColumnsRenamed(
        {"source": "repo", "lang": "path"}
    )
    return scan_licenses(files, default_templates(spark))


@pytest.mark.parametrize(
    "query",
    [licenses, queries.url_verdicts, queries.secret_findings, queries.quality_verdicts],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for plan in [plan_of(query(spark, small_dir)), *plans]:
        assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)


def test_license_results_are_unchanged_when_templates_exceed_broadcast_limit(
    spark, small_dir, monkeypatch
):
    broadcast_result = licenses(spark, small_dir).sort("doc_id").collect()
    monkeypatch.setattr(license_scan, "_MAX_BROADCAST_POSTINGS", 0)
    monkeypatch.setattr(parallel, "MIN_SALTED_ROWS", 2)
    assert licenses(spark, small_dir).sort("doc_id").collect() == broadcast_result
    assert any(row.license for row in broadcast_result)


def test_rule_filter_splits_each_text_once_without_shuffle(spark, small_dir):
    plan = plan_of(
        filter_by_rules(
            read_corpus_table(spark, small_dir, "documents"), DecisionList()
        )
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_tokenization_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = plan_of(queries.token_digests(spark, small_dir))
    assert "struct<doc_id:bigint,text:string>" in plan and "Exchange" not in plan
