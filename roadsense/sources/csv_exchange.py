"""CSV export and import that loses nothing.

Text with commas, quotes, line breaks, surrounding spaces or non-ASCII
characters survives; null and the empty string stay distinct; doubles keep all
digits and timestamps keep microseconds.  Import binds a fixed schema and sets
rows that do not fit it aside in a quarantine folder instead of failing or
silently nulling them.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT_COLUMN = "_corrupt_record"
NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Spark reads any field equal to the null marker as null, so an empty
    # marker would turn empty text into null.  NUL never occurs in real text.
    "nullValue": NULL_MARKER,
}
# Empty text is written quoted so it stays distinct from null (written as a NUL character).
_WRITE = {"emptyValue": '""'}
_READ = {"emptyValue": ""}
#: Records of a written file.  A task reads a file whole, as quoted text may hold line breaks.
FILE_RECORDS = 200_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", file_records: int = FILE_RECORDS) -> None:
    """Write ``df`` as CSV text files with a header row and at most ``file_records`` records each."""
    (df.write.mode(mode).options(**_COMMON).options(**_WRITE).option("quoteAll", "false")
       .option("lineSep", "\n").option("maxRecordsPerFile", file_records).csv(path))


@dataclass
class CsvImport:
    rows: DataFrame
    quarantined: DataFrame


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             staging_path: str) -> CsvImport:
    """Read CSV written by :func:`write_csv` with a fixed schema.

    The text is parsed once into a Parquet staging table at ``staging_path``
    (Spark refuses to query the corrupt-record column of raw CSV on its own).
    ``rows`` are the rows that fit the schema; ``quarantined`` holds the raw
    text of those that do not, and is never part of ``rows``.
    """
    return _stage(_parse(spark, [path], schema), schema, staging_path)


def _parse(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Records in the schema's column order, with the text of those that do not fit it."""
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (spark.read.options(**_COMMON).options(**_READ).option("multiLine", "true")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .schema(with_corrupt).csv(paths))


def _stage(parsed: DataFrame, schema: T.StructType, staging_path: str) -> CsvImport:
    parsed.write.mode("errorifexists").parquet(staging_path)
    staged = parsed.sparkSession.read.parquet(staging_path)
    good = staged.where(F.col(CORRUPT_COLUMN).isNull()).select(*schema.names)
    bad = staged.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return CsvImport(rows=good, quarantined=bad)


def _headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder by their column names, trimmed and in lower case; reads one line of each."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = defaultdict(list)
    for status in files.listStatus(path):
        file = status.getPath()
        if status.isFile() and not file.getName().startswith(("_", ".")):
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(file), "UTF-8"))
            header = lines.readLine()
            lines.close()
            if header is not None:
                found[tuple(c.strip().lower() for c in next(csv.reader([header])))].append(file.toString())
    return found


def read_delivery(spark: SparkSession, folder: str, schema: T.StructType, staging_path: str) -> CsvImport:
    """Read CSV files whose headers name the schema's columns, each file in an order of its own.

    Names match whatever their case and the spaces around them; further columns are left out.  A
    header that lacks a column is refused.  A record with too few or too many fields, or with a
    value that its column's type cannot hold, is set aside with its text.
    """
    types, parts = {f.name: f for f in schema.fields}, []
    for header, files in _headers(spark, folder).items():
        missing = sorted(set(types) - set(header))
        if missing:
            raise ValueError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        own = T.StructType([types.get(c, T.StructField(c, T.StringType())) for c in header])
        parts.append(_parse(spark, files, own).select(*schema.names, CORRUPT_COLUMN))
    if not parts:
        raise ValueError(f"{folder} holds no CSV file with a header")
    return _stage(reduce(DataFrame.unionByName, parts), schema, staging_path)
