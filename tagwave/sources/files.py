"""Post files in JSON Lines, Parquet and CSV, read with declared schemas.

Writers replace their output folder through Spark's committer: part files land
in the folder only when the whole job commits (``_SUCCESS`` marks it), so a run
stopped part way leaves no visible partial output, and the next run replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = {".json": "json", ".parquet": "parquet"}


def format_for(path: str) -> str:
    """File format chosen by path suffix; an unknown suffix raises before any read."""
    clean = path.rstrip("/")
    for suffix, fmt in FORMATS.items():
        if clean.endswith(suffix):
            return fmt
    raise ValueError(f"unsupported input {path!r}: the path must end in .json or .parquet")


def read_posts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read posts stored as JSON Lines or Parquet, picking the reader by suffix."""
    fmt = format_for(path)
    return spark.read.format(fmt).schema(schema).load(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with a declared schema; never inferred, so all-NULL columns keep their type."""
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines, replacing the folder. NULL fields are omitted from each object."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the folder through Spark's committer."""
    df.write.mode("overwrite").parquet(path)


# CSV dialect that survives any text: every field quoted, quotes doubled, no
# trimming. CSV has no NULL: a NULL text is written like '' and reads back as ''.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def _on_one_line(text: Column) -> Column:
    """``text`` with its line breaks as ``\\n`` and ``\\r``, and backslashes doubled."""
    for char, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _with_line_breaks(text: Column) -> Column:
    """Undoes ``_on_one_line``. Between doubled backslashes, a single one always starts a line break."""
    breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), breaks), "\\")


def _change_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(df[f"`{f.name}`"]) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_csv_report(df: DataFrame, path: str, order_by: list | None = None, single_file: bool = True, row_per_line: bool = False) -> None:
    """Write headed CSV, replacing the folder.

    With ``single_file`` (meant for reports whose size is bounded by their
    keys: countries, topics, weeks) the final stage runs in one task, so the
    folder holds one part file sorted by ``order_by``. Without it every task
    writes its own part file, each sorted by ``order_by``.

    With ``row_per_line`` line breaks in texts are written as ``\\n`` and ``\\r`` and
    backslashes are doubled. Many tasks can then read a large file; if a row spans
    lines, one task has to read it from the start.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    if row_per_line:
        out = _change_texts(out, _on_one_line)
    writer = out.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType, row_per_line: bool = False) -> DataFrame:
    """Read CSV written by ``write_csv_report`` with a declared schema and the same ``row_per_line``.

    Every text comes back as it was; a NULL text comes back as ''.
    """
    reader = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    if not row_per_line:
        return reader.csv(path).na.fill("")
    rows = reader.option("multiLine", "false").option("lineSep", "\n").csv(path)
    return _change_texts(rows, _with_line_breaks).na.fill("")
