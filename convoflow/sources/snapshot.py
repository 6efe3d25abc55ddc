"""Lossless CSV snapshots of stored tables.

Default CSV options lose data: embedded newlines split rows, white space is
trimmed and an empty string reads back as null. The options below keep every
value: quoted multi-line fields and no trimming; a null is written as an
unquoted empty field and an empty string as a quoted one (``""``), and the
reader maps only the unquoted empty field to null; timestamps keep their
microseconds. The one value that cannot round-trip is a field consisting of
exactly one NUL character, which reads back as null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

# Marker the reader maps to null; unquoted empty fields are parsed as this marker.
READ_NULL_MARK = "\u0000"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT,
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": READ_NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT,
    "mode": "FAILFAST",
}


def snapshot_folder(base: str, name: str, at: _dt.datetime | None = None) -> str:
    """``base/name_YYYYMMDD_HHMMSS``: a timestamped snapshot location."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return f"{base.rstrip('/')}/{name}_{at:%Y%m%d_%H%M%S}"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header; every task writes its own part. Arrays become JSON text."""
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    df = df.select(*[F.to_json(c).alias(c) if c in arrays else c for c in df.columns])
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back with the table's declared schema."""
    arrays = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, ArrayType)}
    stored = StructType([StructField(f.name, StringType()) if f.name in arrays else f for f in schema.fields])
    rows = spark.read.schema(stored).options(**READ_OPTIONS).csv(path)
    return rows.select(*[F.from_json(c, arrays[c]).alias(c) if c in arrays else c for c in rows.columns])


def read_named(spark: SparkSession, path: str, schema: StructType, required: list[str]) -> DataFrame:
    """Read a snapshot of any age: columns are matched by their names in its header, missing ones are null.

    Raises ``ValueError`` if one of the ``required`` columns is missing; unknown columns are ignored.
    """
    text = spark.read.options(**READ_OPTIONS).csv(path)  # all columns are text
    if missing := [name for name in required if name not in text.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def typed(field):
        if field.name not in text.columns:
            return F.lit(None).cast(field.dataType)
        if field.dataType == TimestampType():
            return F.to_timestamp(field.name, TS_FORMAT)
        if isinstance(field.dataType, ArrayType):
            return F.from_json(field.name, field.dataType)
        return F.col(field.name).cast(field.dataType)

    return text.select(*[typed(field).alias(field.name) for field in schema.fields])
