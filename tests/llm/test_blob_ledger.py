"""Tests that compacting ledger segments preserves all entries and files."""

from pathlib import Path

import pytest

from railweave.llm import blob_ledger
from railweave.llm.blob_ledger import BlobLedger
from railweave.storage import commits


def make_scan_results(spark, first_id: int, rule_version: str):
    """Create scan results for ten blobs starting at ``first_id``. Every fifth blob has a finding."""
    return spark.range(first_id, first_id + 10, numPartitions=2).selectExpr(
        "binary(string(id)) AS blob_id",
        f"array('{rule_version}') AS rule_versions",
        f"filter(array(('{rule_version}' AS rule_version, id AS start, id + 1 AS end)), span -> id % 5 = 0) AS spans",
    )


def entries(ledger: BlobLedger) -> set[tuple]:
    return {
        (int(row.blob_id), row.rule_version, *row.spans)
        for row in ledger.read().collect()
    }


def expected_ledger_rows(*runs: tuple[int, str]) -> set[tuple]:
    pairs = (
        (blob, version)
        for first_id, version in runs
        for blob in range(first_id, first_id + 10)
    )
    return {
        (blob, version) if blob % 5 else (blob, version, (blob, blob + 1))
        for blob, version in pairs
    }


@pytest.mark.parametrize("renames_folders", [True, False])
def test_full_tiers_compact_to_one_row_per_blob(
    spark, tmp_path, monkeypatch, renames_folders
):
    monkeypatch.setattr(commits, "_renames_folders", lambda _: renames_folders)
    ledger = BlobLedger(spark, str(tmp_path), fan_in=2)
    runs = [(0, "a"), (5, "b"), (5, "a"), (9, "c")]
    n_segments = []
    for run in runs:
        ledger.append(make_scan_results(spark, *run))
        n_segments.append(len(ledger.segments()))
    assert n_segments == [1, 1, 2, 1]
    assert entries(ledger) == expected_ledger_rows(
        *runs
    ) and ledger.read().count() == len(expected_ledger_rows(*runs))
    assert ledger.blobs().count() == 19
    assert [
        any(Path(folder.removeprefix("file:")).rglob("*.parquet"))
        for folder in ledger.superseded()
    ] == [True] * 6


def test_findings_skip_clean_blob_partition(spark):
    ledger = BlobLedger(spark)
    assert ledger.findings().collect() == ledger.superseded() == []
    ledger.append(make_scan_results(spark, 0, "a"))
    assert sorted(ledger.findings().collect()) == [(b"0", "a", 0, 1), (b"5", "a", 5, 6)]
    assert {Path(path).parent.name for path in ledger.findings().inputFiles()} == {
        "leaks=true"
    }


def test_interrupted_compaction_loses_no_data_and_is_retried_on_next_append(
    spark, tmp_path, monkeypatch
):
    ledger = BlobLedger(spark, str(tmp_path), fan_in=2)
    write_bytes = blob_ledger.write_bytes

    def interrupt_compaction(spark, path: str, replaced_segments: bytes) -> None:
        write_bytes(spark, path, replaced_segments)
        if replaced_segments != b"[]":
            raise InterruptedError

    ledger.append(make_scan_results(spark, 0, "a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(blob_ledger, "write_bytes", interrupt_compaction)
        ledger.append(make_scan_results(spark, 5, "b"))
    assert len(ledger.segments()) == 2 and entries(ledger) == expected_ledger_rows(
        (0, "a"), (5, "b")
    )

    ledger.append(make_scan_results(spark, 20, "a"))
    assert len(ledger.segments()) == 1 and entries(ledger) == expected_ledger_rows(
        (0, "a"), (5, "b"), (20, "a")
    )
