"""Skew-resistant window operations that stay distributed when one group holds much of a table.

A plain window sorts each group in one task. Here a group is split into slices by its ordering column,
each slice is its own window partition, and one summary row per slice carries state across boundaries.
Results match the plain window, which is used whenever a range check on the ordering column shows that
every group fits in one slice. On a materialised table, file statistics make that check nearly free.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railweave.storage.workspace import materialize


@dataclass(frozen=True)
class Ordering:
    """A window specification: partition by ``keys``, order by the integer column ``by``, then by ``ties``.

    These columns must be non-null and together uniquely identify a row. A slice spans ``width``
    values of ``by``; slice 0 extends that far on both sides of zero. ``is_short`` declares that no
    group needs splitting, e.g. when all rows are known to be in slice 0, and skips the range check.
    """

    keys: tuple[str, ...]
    by: str
    ties: tuple[str, ...] = ()
    width: int = 16_384
    is_short: bool = False

    def checked(self, df: DataFrame) -> "Ordering":
        """Return a copy with ``is_short`` precomputed, valid for DataFrames whose ``by`` values all come from ``df``."""
        return replace(self, is_short=_fits_one_slice(df, self))

    def slice(self) -> Column:
        return F.expr(f"`{self.by}` div {self.width}")


@dataclass(frozen=True)
class RunningAggregate:
    """``sum``, ``min`` or ``max`` of ``value`` over a group's preceding rows, or its following rows if ``ahead``."""

    combine: Callable[[Column], Column]
    value: Column
    ahead: bool = False


_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def with_lead(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``next_<column>``: the value in the group's next row, or null for its last row.

    The first row of each slice is temporarily copied into the previous slice so that ``lead`` crosses boundaries.
    """
    keys = list(ordering.keys)
    sort_columns = [ordering.by, *ordering.ties]

    def build_lead_columns(*partition_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
        return {f"next_{column}": F.lead(column).over(window) for column in columns}

    if _fits_one_slice(df, ordering):
        return df.withColumns(build_lead_columns(*keys))

    sliced = df.withColumn("_slice", ordering.slice())
    boundary_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.min(F.struct(*dict.fromkeys([*sort_columns, *columns]))).alias("_first"))
        .withColumn(
            "_slice", F.lag("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter("_slice IS NOT NULL")
        .selectExpr(*keys, "_slice", "_first.*", "true AS _lent")
    )
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(build_lead_columns(*keys, "_slice"))
        .filter("_lent IS NULL")
        .drop("_slice", "_lent")
    )


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per named running aggregate. The current row is excluded, and an empty window yields null."""
    keys = list(ordering.keys)
    sort_columns = [ordering.by, *ordering.ties]

    def build_running_columns(*partition_keys: str) -> dict[str, Column]:
        return {
            name: agg.combine(agg.value).over(
                _exclusive_window(partition_keys, sort_columns, agg.ahead)
            )
            for name, agg in aggregates.items()
        }

    if _fits_one_slice(df, ordering):
        return df.withColumns(build_running_columns(*keys))

    sliced = df.withColumn("_slice", ordering.slice())
    cross_slice_columns = {
        f"_{name}": agg.combine(F.col(f"_{name}")).over(
            _exclusive_window(keys, ["_slice"], agg.ahead)
        )
        for name, agg in aggregates.items()
    }
    slice_carryover = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *(
                agg.combine(agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            )
        )
        .withColumns(cross_slice_columns)
    )
    merged_columns = {
        name: _MERGE_FUNCTIONS[aggregates[name].combine](partial, F.col(f"_{name}"))
        for name, partial in build_running_columns(*keys, "_slice").items()
    }
    return (
        sliced.join(slice_carryover, [*keys, "_slice"])
        .withColumns(merged_columns)
        .select(*df.columns, *aggregates)
    )


def with_row_number(
    df: DataFrame, ordering: Ordering, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_aggregates(
        df, ordering, **{name: RunningAggregate(F.sum, F.lit(1))}
    )
    return counted.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Rank each group's rows from 1 by ``sort_columns``: non-null columns of any type that uniquely identify a row.

    The slices are Spark's range partitions, which stay balanced however many rows tie on the leading columns.
    Range boundaries are sampled, so the partitioned data is materialised before it is reused.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *sort_columns).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_row_number(
        partitioned, Ordering(tuple(keys), "_range", tuple(sort_columns), width=1), name
    ).drop("_range")


def _fits_one_slice(df: DataFrame, ordering: Ordering) -> bool:
    out_of_range = (
        f"`{ordering.by}` >= {ordering.width} OR `{ordering.by}` <= -{ordering.width}"
    )
    return ordering.is_short or df.filter(out_of_range).isEmpty()


def _exclusive_window(
    keys: Sequence[str], sort_columns: Sequence[str], ahead: bool
) -> WindowSpec:
    """Build a window over the preceding rows. ``ahead`` reverses the sort, as a shrinking frame takes quadratic time."""
    direction = F.desc if ahead else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, sort_columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
