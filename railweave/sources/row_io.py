"""Run per-row file I/O on the executors and emit the results in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A worker holds several copies of each batch: Python objects, Arrow arrays and the serialized output.
_BATCH_BYTES = 2 << 20

# Approximate Python object overhead per value, counted so that many small results also trigger a flush.
_VALUE_BYTES = 64


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values, and emit the row once per yielded tuple, with its fields appended.

    ``result_ddl`` is the DDL schema of the tuples. Columns in ``drop`` are not returned from the Python worker,
    which avoids copying large values a second time.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name
        for name in df.columns
        if name not in drop and name not in result_schema.names
    ]
    result_types = to_arrow_schema(result_schema).types

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch[name].take(row_indices) for name in passthrough_cols
        ]
        result_arrays = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*results), result_types)
        ]
        return pa.record_batch(
            passthrough_arrays + result_arrays,
            names=passthrough_cols + result_schema.names,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for index in range(batch.num_rows):
                for result in func(
                    *(batch[name][index].as_py() for name in input_cols)
                ):
                    row_indices.append(index)
                    results.append(result)
                    buffered_bytes += _VALUE_BYTES * len(result)
                    buffered_bytes += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, str))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_batches,
        StructType(
            [df.schema[name] for name in passthrough_cols] + result_schema.fields
        ),
    )
