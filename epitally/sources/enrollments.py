"""The enrollment export: one row per client per program episode.

The export is read with a declared schema (never inferred).  Dates arrive as
text in several layouts and with junk tokens; :func:`parse_enrollments` turns
them into ``DateType`` and nulls the missing-value tokens in every other text
column, keeping all other values byte for byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.sources.csv_files import read_csv_by_header
from epitally.sources.headers import conform_columns
from epitally.functions.dates import DATE_FORMATS, NULL_TOKENS, null_tokens_to_null, parse_date_text

_COLUMNS = [
    ("client_id", T.LongType()),
    ("name", T.StringType()),
    ("program_name", T.StringType()),
    ("program_id", T.StringType()),
    ("site_id", T.StringType()),
    ("start_date", T.StringType()),
    ("end_date", T.StringType()),
    ("dismissal_reason", T.StringType()),
    ("veteran_status", T.StringType()),
    ("chronic_code", T.StringType()),
    ("age", T.IntegerType()),
    ("relationship", T.StringType()),
    ("family_name", T.StringType()),
    ("family_enterprise_id", T.StringType()),
    ("gender", T.StringType()),
    ("race", T.StringType()),
    ("ethnicity", T.StringType()),
    ("race_ethnicity", T.StringType()),
    ("dob", T.StringType()),
    ("family_score", T.StringType()),
    ("single_score", T.StringType()),
    ("updated_at", T.TimestampType()),
]

DATE_COLUMNS = ("start_date", "end_date")

# Columns every export must carry.
REQUIRED_COLUMNS = ("client_id", "program_name", "start_date", "end_date", "dismissal_reason")

RAW_ENROLLMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _COLUMNS])

EPISODE_SCHEMA = T.StructType(
    [T.StructField(n, T.DateType() if n in DATE_COLUMNS else t, True) for n, t in _COLUMNS]
)


def export_schema(spark: SparkSession, path: str) -> T.StructType:
    """The declared schema, limited to the columns a Parquet export really has.

    Declaring an absent column would fill it with nulls and hide from
    ``drop_identifiers`` that an identifier was renamed.  Timestamps stored without a
    time zone are read as stored.
    """
    held = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [n for n in REQUIRED_COLUMNS if n not in held]
    if missing:
        raise ValueError(f"enrollment export lacks columns {missing}")
    return T.StructType([T.StructField(n, held[n] if isinstance(held[n], T.TimestampNTZType) else t, True)
                         for n, t in _COLUMNS if n in held])


def _by_name(export: DataFrame) -> DataFrame:
    """The known columns of a CSV export, cast by name because everything in it is text."""
    return export.select(*[F.expr(f"try_cast(`{n}` AS {t.simpleString()})").alias(n)
                           for n, t in _COLUMNS if n in export.columns])


def read_csv_enrollments(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV export of one or more files, each read by its own header.

    Files may differ in the order of their columns, but all must have the same ones: a column
    missing from one file may be an identifier under another name.
    """
    files = [_by_name(conform_columns(f)) for f in read_csv_by_header(spark, path, multi_line)]
    held = {n for f in files for n in f.columns}
    missing = sorted({n for f in files for n in held.difference(f.columns)} | set(REQUIRED_COLUMNS) - held)
    if missing:
        raise ValueError(f"enrollment CSV files lack columns {missing}")
    return reduce(DataFrame.unionByName, files)


def read_raw_enrollments(spark: SparkSession, path: str, fmt: str = "parquet",
                         multi_line: bool = False) -> DataFrame:
    """Read the export as delivered, dates still text, with the columns it has.

    ``fmt`` is ``parquet`` or ``csv``; the provider's headers of a CSV export are
    renamed to canonical names.  Set ``multi_line`` if quoted values hold line
    breaks; one task then reads each file.
    """
    if fmt == "parquet":
        return spark.read.schema(export_schema(spark, path)).parquet(path)
    if fmt == "csv":
        return read_csv_enrollments(spark, path, multi_line)
    raise ValueError(f"unsupported export format {fmt!r}")


def parse_enrollments(raw: DataFrame, date_formats=DATE_FORMATS, null_tokens=NULL_TOKENS) -> DataFrame:
    """Typed episode rows: dates parsed, missing-value tokens nulled.

    One output row per input row, columns in input order.  Other columns pass
    through; a timestamp without a time zone keeps its clock time.
    """
    cols = []
    for field in raw.schema.fields:
        n = field.name
        if n in DATE_COLUMNS:
            cols.append(parse_date_text(null_tokens_to_null(n, null_tokens), date_formats).alias(n))
        elif isinstance(field.dataType, T.StringType):
            cols.append(null_tokens_to_null(n, null_tokens).alias(n))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(n).cast("timestamp").alias(n))
        else:
            cols.append(F.col(n))
    return raw.select(*cols)


def read_enrollments(spark: SparkSession, path: str, fmt: str = "parquet",
                     multi_line: bool = False) -> DataFrame:
    """Read and parse the export into typed episode rows (the parsed episodes)."""
    return parse_enrollments(read_raw_enrollments(spark, path, fmt, multi_line))
