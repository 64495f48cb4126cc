"""Builders for small test corpora. All prose and spam is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi".split()


def table(
    spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA, clashing: str = ""
) -> DataFrame:
    """Create a DataFrame from rows, adding a string column per name in ``clashing`` to test name collisions."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in clashing.split()))


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(rng: random.Random, n_words: int = 80) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def make_spam(rng: random.Random, kind: int) -> str:
    """Generate text full of symbols, capitals or digits, but long and varied enough to pass the base rules."""
    prose = make_prose(rng, rng.randint(60, 120))
    with_digits = " ".join(f"{word}{rng.randrange(9999)}" for word in prose.split())
    return [prose.replace(" ", " | "), prose.upper(), with_digits][kind]


def make_labelled_corpus(size: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate ``(doc_id, text, quality)`` rows in which every fourth document is spam."""
    rng = random.Random(seed)
    return [
        (
            (doc_id, make_prose(rng, rng.randint(60, 120)), 1)
            if doc_id % 4
            else (doc_id, make_spam(rng, doc_id % 3), 0)
        )
        for doc_id in range(size)
    ]
