"""CSV scans and sinks for survey tables.

Spark's CSV defaults differ from the survey exports in ways that change values, so the
options here are set explicitly:

* ``escape='"'`` reads a doubled quote inside a quoted field as one quote;
* leading and trailing spaces are kept, and quoted on write;
* a schema given to the reader binds by position, so scans read every column as text
  and bind by header name afterwards;
* fields with line breaks need ``multi_line``; it stops a file being split, so it is off by
  default, and the writer bounds file size with ``maxRecordsPerFile`` to keep re-reads parallel.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.missing import null_if_missing

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Rows per written CSV part; keeps each part small enough that a multi-line re-read stays parallel.
MAX_RECORDS_PER_FILE = 1_000_000

# Text that is quoted in a CSV file: empty, with a comma, quote or line break, or with spaces at an edge.
NEEDS_QUOTES = r'^$|[",\r\n]|^\s|\s$'

# Files whose header line is looked up at the same time.
HEADERS_AT_ONCE = 16

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The column names of each header line in use, and the files that start with it.

    Of each file only the first line that isn't blank is read, several files at a time.
    """
    files = [unquote(file) for file in sorted(spark.read.text(path).inputFiles())]

    def header(file: str) -> str | None:
        first = spark.read.text(file).filter("_metadata.file_block_start = 0 and trim(value) != ''").first()
        return None if first is None else first["value"].removeprefix("\ufeff")

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, line in zip(files, pool.map(header, files), strict=True):
            if line is not None:
                groups.setdefault(line, []).append(file)
    return [(next(csv.reader([line])), own) for line, own in groups.items()]


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    na_values: list[str] | None = None,
    timestamp_format: str = TIMESTAMP_TEXT_FORMAT,
    null_value: str | None = None,
    multi_line: bool = False,
    header: Sequence[str] | None = None,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Read CSV files with a header and bind columns **by header name** to ``schema``.

    Each file is bound by its own header, so files may order their columns differently.  Finding the
    headers reads the first line of each file; ``header`` gives the names where all files are known to share them.
    ``rename`` turns a header's name into the schema's.

    Fields equal to a missing-value token (by default the pandas list, which includes the
    empty field) become null before casting.  A column of ``schema`` absent from the header
    is null; of columns with the same name the first counts.  Values that do not fit the column
    type fail the job (ANSI casts).

    ``null_value`` replaces Spark's own null marker (the empty string); with a marker that
    never occurs and ``na_values=[]``, an unquoted empty field is null and a quoted empty
    field stays an empty string, which is how :func:`write_csv` tells them apart.
    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", multi_line)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    groups = [(list(header), [])] if header else _files_by_header(spark, path)
    out = spark.createDataFrame([], schema)
    for names, files in groups:
        texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        text = reader.schema(texts).csv(files if len(groups) > 1 else path)
        known = [rename(name) for name in names]
        bound = text.select(*[_bind(f, known, na_values, timestamp_format) for f in schema.fields])
        out = bound if names is groups[0][0] else out.unionByName(bound)
    return out


def _bind(field: T.StructField, names: list[str], na_values: list[str] | None, timestamp_format: str) -> Column:
    if field.name not in names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    raw = null_if_missing(F.col(f"_{names.index(field.name)}"), na_values)
    if isinstance(field.dataType, T.TimestampNTZType):
        value = F.to_timestamp_ntz(raw, F.lit(timestamp_format))
    elif isinstance(field.dataType, T.TimestampType):
        value = F.to_timestamp(raw, F.lit(timestamp_format))
    else:
        value = raw.cast(field.dataType)
    return value.alias(field.name)


def _csv_field(field: T.StructField, timestamp_format: str) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampNTZType | T.TimestampType):
        c = F.date_format(c, timestamp_format)
    elif isinstance(field.dataType, T.StringType):
        c = F.when(c.rlike(NEEDS_QUOTES), quoted(c)).otherwise(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def quoted(text: Column) -> Column:
    """A text in quotes, with those inside it doubled."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_csv(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_TEXT_FORMAT) -> None:
    """Write ``df`` as a folder of CSV parts with a header, replacing earlier output.

    Null is an empty field and an empty text a quoted one; text is written unchanged, and fields
    holding a comma, quote, line break or edge spaces are quoted with inner quotes doubled.
    Spark's own CSV writer leaves edge spaces unquoted, so lines are put together here.  An empty
    table has no lines, not even a header.
    """
    line = F.concat_ws(",", *[_csv_field(f, timestamp_format) for f in df.schema.fields])
    names = io.StringIO()
    csv.writer(names, lineterminator="\n").writerow(df.columns)
    # The id counts the rows of each task from 0 in its lower 33 bits, and a new file starts at every full count.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    start = place % MAX_RECORDS_PER_FILE == 0
    lines = df.select(F.concat(F.when(start, F.lit(names.getvalue())).otherwise(""), line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header and let Spark infer column types from the values.

    Inference costs an extra pass over the files; prefer :func:`read_csv_by_name` with a
    schema when the layout is known.
    """
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", multi_line)
        .option("inferSchema", "true")
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )


def inferred_schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in order: position, column_name, data_type (Spark's simple type name)."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
