"""Parse CSV blocks into records, typed rows and faults. All of it is generated code; none runs in Python."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.functions.numbers import parse_double, parse_int
from railweave.functions.text import trim_to_null
from railweave.operators.normalize import cast_columns
from railweave.schema import TABLE_TO_FILE, GTFS_COLUMNS
from railweave.sources.csv_blocks import QUOTED_CONTENT_PATTERN

_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'

# Most records have no comma or quote inside a value, and splitting those is several times faster than matching.
_SPLIT_RECORDS_SQL = rf"""if(contains(text, '"'), regexp_extract_all(text, r'(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+', 0),
                   array_remove(split(replace(text, '\r', '\n'), '\n'), ''))"""
_SPLIT_FIELDS_SQL = rf"""CASE WHEN NOT contains(record, '"') THEN split(record, ',')
                    WHEN record RLIKE r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z' THEN split(replace(record, '"'), ',')
                    ELSE regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),', 1) END"""


def split_records(blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One row per ``record``, with its ``record_number`` and its ``fields``, which :func:`unquoted` reads."""
    return (
        blocks.selectExpr(
            *carried, "first_record", "make_valid_utf8(string(data)) AS text"
        )
        .selectExpr(
            *carried,
            "first_record",
            f"posexplode({_SPLIT_RECORDS_SQL}) AS (place, record)",
        )
        .selectExpr(
            *carried,
            "first_record + place AS record_number",
            "record",
            f"{_SPLIT_FIELDS_SQL} AS fields",
        )
    )


def unquote_field(field: str) -> Column:
    """The text that the field in the named column stands for."""
    quoted, plain = (
        f"""regexp_extract({field}, r'(?s)"({QUOTED_CONTENT_PATTERN})"(.*)', {group})"""
        for group in (1, 2)
    )
    return F.expr(
        f"""if(startswith({field}, '"'), replace({quoted}, repeat('"', 2), '"') || {plain}, {field})"""
    )


def parse_typed_rows(
    blocks: DataFrame,
    table: str,
    keys: Sequence[str],
    null_tokens: Collection[str] = (),
) -> DataFrame:
    """The records of one table's blocks, trimmed and typed, after the ``keys`` of their file.

    A column that the file or a short record lacks is null, and further fields are ignored.
    """
    columns = list(GTFS_COLUMNS[table])
    fields = (
        f"get(fields, places[{index}]) AS {name}" for index, name in enumerate(columns)
    )
    # No filter is pushed below a generator. There, it would split the record again for each mention of a value.
    trimmed = F.inline(
        F.array(F.struct(*(trim_to_null(name).alias(name) for name in columns)))
    )
    values = split_records(blocks, [*keys, "places"]).selectExpr(*keys, *fields)
    text = values.withColumns({name: unquote_field(name) for name in columns}).select(
        *keys, trimmed
    )
    return cast_columns(text, table, null_tokens)


def find_parse_errors(
    blocks: DataFrame, keys: Sequence[str], null_tokens: Collection[str] = ()
) -> DataFrame:
    """Whatever :func:`typed_rows` pads, cuts or turns to null, in blocks of any tables. Size is never a fault.

    Each row has the file's ``keys``, ``table_name``, ``record_number``, ``fault`` and the ``record`` itself:

    * ``short_record`` or ``long_record``, if it has fewer or more fields than the header;
    * ``bad_number`` for each numeric value that is neither blank nor readable, as ``column_name`` and ``raw_value``;
    * ``open_quote``, and nothing else, if its last value runs to the end of the file.

    A record longer than a block, or with an open quote, is shown with the table's columns only.
    """
    file = [*keys, "file_name"]
    layouts = ", ".join(
        f"'{name}', {_build_checks_sql(table)}" for table, name in TABLE_TO_FILE.items()
    )
    value = F.col("raw_value")
    number = F.when(F.col("is_whole"), parse_int(value)).otherwise(parse_double(value))
    fault = (
        F.when(F.expr("column_name IS NULL AND surplus < 0"), "short_record")
        .when(F.expr("column_name IS NULL AND surplus > 0"), "long_record")
        .when(
            value.isNotNull() & ~value.isin(list(null_tokens)) & number.isNull(),
            "bad_number",
        )
    )
    checked = (
        split_records(blocks.filter("NOT open_quote"), [*file, "places", "n_fields"])
        .selectExpr(
            "*",
            "size(fields) - n_fields AS surplus",
            f"inline(map({layouts})[file_name])",
        )
        .withColumn("raw_value", F.expr("get(fields, places[column_index])"))
        # Nearly all numbers are plain enough to pass here, before they are unquoted, trimmed and parsed.
        .filter(r"""CASE WHEN column_name IS NULL THEN surplus <> 0
                     WHEN is_whole THEN NOT raw_value RLIKE r'\A\d{1,9}\z'
                     ELSE NOT raw_value RLIKE r'\A-?\d{1,9}\.\d+\z' END""")
        .withColumn("raw_value", unquote_field("raw_value"))
        .withColumn("raw_value", F.explode(F.array(trim_to_null("raw_value"))))
        .select(
            *file,
            "record_number",
            fault.alias("fault"),
            "column_name",
            "raw_value",
            "record",
        )
        .filter("fault IS NOT NULL")
    )
    unclosed = blocks.filter("open_quote").selectExpr(
        *file,
        "first_record AS record_number",
        "'open_quote' AS fault",
        "coalesce(array_join(header, ','), make_valid_utf8(string(data))) AS record",
    )
    return (
        checked.unionByName(unclosed, allowMissingColumns=True)
        .withColumn("file_name", F.substring_index("file_name", ".", 1))
        .withColumnRenamed("file_name", "table_name")
    )


def _build_checks_sql(table: str) -> str:
    """A check without a column, for the number of fields, and one for each numeric column."""
    checks = [
        "(string(NULL) AS column_name, int(NULL) AS column_index, false AS is_whole)"
    ]
    for index, (name, kind) in enumerate(GTFS_COLUMNS[table].items()):
        if kind != "string":
            checks.append(
                f"('{name}' AS column_name, {index} AS column_index, {kind == 'int'} AS is_whole)"
            )
    return f"array({', '.join(checks)})"
