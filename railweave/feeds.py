"""Feed collections, stored as one DataFrame per GTFS table with a ``feed`` column."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.schema import SCHEMAS, TABLES


class FeedSet(Mapping[str, DataFrame]):
    """Mapping from table name to DataFrame for the eight GTFS tables of any number of feeds.

    Feeds are identified by the ``feed`` column, so query plans do not grow with the number of feeds.
    Each DataFrame is built lazily on first access.
    """

    def __init__(self, table_factory: Callable[[str], DataFrame]):
        self._plan = table_factory
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "FeedSet":
        """Create a FeedSet from the given tables. Omitted tables are empty."""
        if unknown := set(tables) - set(TABLES):
            raise ValueError(f"not GTFS tables: {sorted(unknown)}")
        return cls(
            lambda name: (
                tables[name] if name in tables else create_empty_table(spark, name)
            )
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise KeyError(table)
        if table not in self._tables:
            self._tables[table] = self._plan(table)
        return self._tables[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def replace(self, **tables: DataFrame) -> "FeedSet":
        """Return a new FeedSet with the given tables replaced."""
        return FeedSet(lambda name: tables[name] if name in tables else self[name])

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "FeedSet":
        """Apply a transformation to every table."""
        return FeedSet(lambda name: transform(self[name]))


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Create an empty DataFrame with the schema of the given table."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(*feed_sets: FeedSet) -> FeedSet:
    """Union feed sets table by table."""
    return FeedSet(lambda name: union_all(feeds[name] for feeds in feed_sets))


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, labelling each row with its DataFrame's key in ``tables``."""
    return union_all(
        df.withColumn(label_column, F.lit(name)) for name, df in tables.items()
    )


def get_feed_codes(feeds: FeedSet) -> DataFrame:
    """Return the distinct feed codes across all tables."""
    return union_all(df.select("feed") for df in feeds.values()).distinct()


def count_rows(**feed_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by ``feed`` and ``table_name``, with one count column per named feed set.

    Every feed present in the input gets a row for each of the eight tables.
    """
    labelled_rows = union_all(
        df.selectExpr("feed", f"'{table}' AS source", f"'{name}' AS side")
        for name, tables in feed_sets.items()
        for table, df in tables.items()
    )
    agg_exprs = [
        F.expr(f"sum(if(side = '{name}' AND source = table_name, count, 0)) AS {name}")
        for name in feed_sets
    ]
    return (
        labelled_rows.groupBy("feed", "source", "side")
        .count()
        .withColumn("table_name", F.explode(F.lit(list(TABLES))))
        .groupBy("feed", "table_name")
        .agg(*agg_exprs)
    )
