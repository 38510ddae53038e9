"""CSV export files: landing line tables as files, reading and writing CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Data lines per written chunk of an export file.
CHUNK_LINES = 200_000

# Keep text exactly as stored when writing: Spark trims it by default.
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def lines_to_files(lines: DataFrame, folder: str, chunk_lines: int = CHUNK_LINES) -> str:
    """Write a table of text lines back out as headed CSV files.

    ``lines`` holds ``file_name``, ``line_no`` (1-based, line 1 is the header)
    and ``line``. Every file is cut into chunks of at most ``chunk_lines``
    data lines and each chunk is written as its own file under
    ``folder/file_name=<name>/chunk=<n>/``, starting with a copy of its file's
    header. A single huge file therefore spreads over many tasks and files,
    and a CSV reader with ``header`` sees the same rows as in the unsplit
    file. Header lines are joined to their chunks by file name.
    Returns ``folder``.
    """
    keyed = lines.select("file_name", "line_no", "line")
    headers = keyed.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    data = keyed.where(F.col("line_no") > 1).withColumn(
        "chunk", F.floor((F.col("line_no") - 2) / chunk_lines).cast("int"))
    chunks = data.select("file_name", "chunk").distinct()
    heads = chunks.join(headers, "file_name").select(
        "file_name", "chunk", F.lit(1).alias("line_no"), F.col("_header").alias("line"))
    (
        data.unionByName(heads)
        .repartition("file_name", "chunk")
        .sortWithinPartitions("file_name", "chunk", "line_no")
        .select("file_name", "chunk", "line")
        .write.mode("errorifexists")
        .partitionBy("file_name", "chunk")
        .text(folder)
    )
    return folder


def read_csv(spark: SparkSession, path: str, infer_types: bool = True,
             keep_empty_strings: bool = False, schema: str | None = None) -> DataFrame:
    """Read a folder of headed, comma-separated files (searched recursively).

    With ``infer_types`` each column's type is inferred over all rows (int,
    double, date or string), otherwise every column is text. Empty fields are
    null, missing trailing fields are null and surplus ones are dropped; an
    empty header name becomes ``_c<position>``. ``keep_empty_strings`` reads a
    quoted empty field (``""``, as :func:`write_csv` writes an empty string)
    as an empty string while unquoted empty fields stay null. A declared
    ``schema`` (DDL) replaces inference, which otherwise costs one extra full
    pass over the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
        infer_types = False
    if keep_empty_strings:
        # Only unquoted empty fields map to this marker, and so to null.
        reader = reader.option("nullValue", "\u0000")
    return (
        reader.option("header", "true")
        .option("inferSchema", "true" if infer_types else "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV files, text kept exactly (spaces, empty strings).

    By default every partition writes its own file in parallel. ``single_file``
    moves all rows to one final task so the folder holds exactly one data
    file; the work before that shuffle stays parallel. ``mode`` follows
    Spark's save modes; by default an existing folder is an error, and
    ``"overwrite"`` replaces its contents when the caller asks for that.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
    return path


def unnamed_columns(df: DataFrame) -> list[str]:
    """Columns named by Spark for an empty header field (``_c<n>``)."""
    return [c for c in df.columns if c.startswith("_c") and c[2:].isdigit()]


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop the columns a trailing header comma creates."""
    return df.drop(*unnamed_columns(df))
