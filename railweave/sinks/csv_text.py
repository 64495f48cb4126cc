"""Serialize GTFS tables as CSV: UTF-8, nulls as empty fields, embedded quotes doubled, no scientific notation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.feeds import FeedSet
from railweave.functions.numbers import format_plain_decimal
from railweave.parallel import run_concurrently
from railweave.schema import GTFS_COLUMNS
from railweave.storage.folders import staged_folder

# By default, Spark escapes with backslashes, trims values and writes empty strings as two quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


def header_line(table: str) -> str:
    """Return the CSV header line for a table."""
    return ",".join(GTFS_COLUMNS[table]) + "\n"


def format_csv_record(table: str) -> Column:
    """Format each row of the table as a newline-terminated CSV record."""
    fields = [
        F.coalesce(
            _quote_field(name) if dtype == "string" else _format_as_string(name, dtype),
            F.lit(""),
        )
        for name, dtype in GTFS_COLUMNS[table].items()
    ]
    return F.concat(F.concat_ws(",", *fields), F.lit("\n"))


def write_csv_tables(feeds: FeedSet, folder: str) -> None:
    """Write each table as a folder of CSV part files with headers, for consumers that read in parallel."""
    tables: dict[str, DataFrame] = {
        table: df.select(
            *(
                _format_as_string(name, dtype).alias(name)
                for name, dtype in GTFS_COLUMNS[table].items()
            )
        )
        for table, df in feeds.items()
    }
    spark = tables["stops"].sparkSession
    with staged_folder(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda name: tables[name]
            .write.options(**CSV_OPTIONS)
            .csv(f"{staging_dir}/{name}"),
            tables,
        )


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table written by :func:`write_csv_tables`."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in GTFS_COLUMNS[table].items())
    return spark.read.options(**CSV_OPTIONS).csv(
        f"{folder}/{table}", schema, lineSep="\n"
    )


def _format_as_string(column: str, dtype: str) -> Column:
    return (
        format_plain_decimal(column)
        if dtype == "double"
        else F.col(column).cast("string")
    )


def _quote_field(column: str) -> Column:
    needs_quoting = " OR ".join(
        f"contains({column}, '{character}')" for character in (",", '"', r"\n", r"\r")
    )
    return F.expr(
        f"""if({needs_quoting}, concat('"', replace({column}, '"', repeat('"', 2)), '"'), {column})"""
    )
