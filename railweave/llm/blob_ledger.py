"""Track which blobs were scanned with which rules, in an append-only log of Parquet segments with tiered compaction.

Each run appends a tier 0 segment. Once a tier has ``fan_in`` segments, they are compacted into one segment in the
next tier, with one row per blob. Readers therefore open few segments regardless of the number of runs, and each row
is rewritten only once per tier. Segments are partitioned by ``leaks``, which is true for only a few blobs.

Nothing is ever deleted. A compacted segment is committed atomically with a manifest of the segments it replaces.
Duplicate entries are harmless, so runs can be concurrent or be interrupted at any point.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.storage.commits import committed_folder, get_committed_location
from railweave.storage.folders import exists, list_names, read_bytes, write_bytes
from railweave.storage.workspace import new_scratch_path

_SPAN_TYPE = "struct<rule_version: string, start: long, end: long>"
_BLOB_SCHEMA = f"blob_id binary, rule_versions array<string>, spans array<{_SPAN_TYPE}>"
_SEGMENT_PATTERN = re.compile(r"tier(\d+)-[0-9a-f]{32}")
_REPLACES = "_REPLACES"


class BlobLedger:
    """A log of scan results stored in ``folder``. Starts empty if no folder is given. Unrelated files are ignored."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("a merge takes at least two segments")
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "ledger")
        self.fan_in = fan_in

    def blobs(self) -> DataFrame:
        """Return each ``blob_id`` with the ``rule_versions`` that scanned it and their ``spans``, once per segment."""
        return self._scan(self.segments())

    def findings(self) -> DataFrame:
        """Return the ``blob_id``, ``rule_version``, ``start`` and ``end`` of each span.

        Only the ``leaks=true`` partitions are read.
        """
        return self._scan(self.segments(), leaks=["true"]).select(
            "blob_id", F.inline("spans")
        )

    def read(self) -> DataFrame:
        """Return the ``spans`` found per ``blob_id`` and ``rule_version``. Concurrent runs can leave duplicate rows."""
        exploded = self.blobs().select(
            "blob_id", F.explode("rule_versions").alias("rule_version"), "spans"
        )
        rule_spans = F.filter(
            "spans", lambda span: span.rule_version == F.col("rule_version")
        )
        return exploded.withColumn(
            "spans",
            F.transform(rule_spans, lambda span: span.dropFields("rule_version")),
        )

    def append(self, blobs: DataFrame) -> None:
        """Append the rows atomically, then compact any full tiers."""
        self._write(blobs, tier=0, replaces=[])
        for tier in range(1 + max(map(_parse_tier, self.segments()))):
            tier_segments = {
                name: folder
                for name, folder in self.segments().items()
                if _parse_tier(name) == tier
            }
            if len(tier_segments) >= self.fan_in:
                self._write(
                    _merge_blob_records(self._scan(tier_segments)),
                    tier + 1,
                    replaces=list(tier_segments),
                )

    def segments(self) -> dict[str, str]:
        """Return the active segments as a mapping from segment name to data folder."""
        return self._locate(self._names() - self._replaced())

    def superseded(self) -> list[str]:
        """Return the folders that future runs no longer read, which a storage lifecycle policy can delete."""
        return list(self._locate(self._names() & self._replaced()).values())

    def _names(self) -> set[str]:
        return set(
            filter(_SEGMENT_PATTERN.fullmatch, list_names(self.spark, self.folder))
        )

    def _replaced(self) -> set[str]:
        manifests = (
            f"{folder}/{_REPLACES}"
            for folder in self._locate(set(filter(_parse_tier, self._names()))).values()
        )
        return {
            name
            for path in manifests
            if exists(self.spark, path)
            for name in json.loads(read_bytes(self.spark, path))
        }

    def _locate(self, names: set[str]) -> dict[str, str]:
        locations = {
            name: get_committed_location(self.spark, f"{self.folder}/{name}")
            for name in sorted(names)
        }
        return {name: folder for name, folder in locations.items() if folder}

    def _write(self, blobs: DataFrame, tier: int, replaces: list[str]) -> None:
        with committed_folder(
            self.spark, f"{self.folder}/tier{tier}-{uuid.uuid4().hex}"
        ) as folder:
            blobs.withColumn("leaks", F.size("spans") > 0).write.parquet(
                folder, partitionBy="leaks"
            )
            write_bytes(
                self.spark, f"{folder}/{_REPLACES}", json.dumps(replaces).encode()
            )

    def _scan(
        self, segments: Mapping[str, str], leaks: Sequence[str] = ("true", "false")
    ) -> DataFrame:
        partitions = (
            f"{folder}/leaks={value}" for folder in segments.values() for value in leaks
        )
        return self.spark.read.schema(_BLOB_SCHEMA).parquet(
            *(path for path in partitions if exists(self.spark, path))
        )


def _parse_tier(segment: str) -> int:
    return int(_SEGMENT_PATTERN.fullmatch(segment)[1])


def _merge_blob_records(blobs: DataFrame) -> DataFrame:
    agg_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("rule_versions", "spans")
    )
    return blobs.groupBy("blob_id").agg(*agg_exprs)
