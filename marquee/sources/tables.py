"""Readers for the raw tables.

A source location may hold CSV (the original exports: header line, quoted
multi-line cells, ``""`` for a quote) or Parquet. Either way the job sees the
declared schema: CSV columns are matched to it by header name, and Parquet
columns are projected and cast to it, so only the declared columns are scanned.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.sources import schemas


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def literal_path(path: str) -> str:
    """``path`` as a pattern that matches only itself."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _first_record(spark: SparkSession, file) -> tuple[tuple[str, ...], bool]:
    """(cells of a CSV file's first record, whether its line ends in a carriage return), read from the start of the file alone."""
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    data, end = b"", -1
    try:
        while end < 0 and (more := bytes(stream.readNBytes(1 << 16))):
            data += more
            # A line end after an odd number of quotes lies within a cell.
            end = next((m.start() for m in re.finditer(b"\n", data) if not data.count(b'"', 0, m.start()) % 2), -1)
    finally:
        stream.close()
    record = data if end < 0 else data[:end]
    return tuple(next(csv.reader([record.decode("utf-8-sig").removesuffix("\r")]), [])), record.endswith(b"\r")


def _headers(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files under ``path`` by their first record; ``path`` is taken as it is if it exists, else as a pattern."""
    jvm = spark.sparkContext._jvm
    given = jvm.org.apache.hadoop.fs.Path(path)
    exists = given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(given)
    listed = spark.read.text(literal_path(path) if exists else path).inputFiles()
    # Listed names are percent-encoded.
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in sorted(listed)]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _first_record(spark, file), files))
    found: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header[0]:
            found.setdefault(header, []).append(file.toString())
    return found


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV exports as text, matching columns by header name.

    Cells may be quoted, span lines and hold ``""`` for a quote; a backslash is
    an ordinary character and an empty cell is null. Files may order their
    columns differently and have more than the declared ones; a file that lacks
    one raises ValueError, and empty files hold no rows. A multi-line file
    cannot be split, so point this at a folder of many files for parallelism.
    """
    parts = []
    for (header, returns), files in _headers(spark, path).items():
        missing = [c for c in schema.names if c not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        # Plain names allow for repeated headers; the first column of a name counts.
        names = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        rows = (
            spark.read.schema(names).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1)
            .option("mode", "PERMISSIVE").csv([literal_path(f) for f in files])
        )
        if returns:
            # Spark takes the line end from the first line break it meets, which a cell may hold.
            rows = rows.withColumn(names.names[-1], F.regexp_replace(names.names[-1], r"\r\z", ""))
        cells = [F.nullif(F.col(f"c{header.index(f.name)}"), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields]
        parts.append(rows.select(cells))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_source(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read ``path`` as ``schema``; ``fmt`` is 'csv' or 'parquet' (default: by extension)."""
    fmt = fmt or ("csv" if _is_csv(path) else "parquet")
    if fmt == "csv":
        return read_csv_export(spark, path, schema)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def movies(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.MOVIES_TEXT)


def credits(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.CREDITS_TEXT)


def metadata(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.METADATA_TEXT)


def chart(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.CHART_SCHEMA)


def landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LANDING_SCHEMA.fields]
    )


def source_cells(frame: DataFrame, source: str) -> DataFrame:
    """(source, cells): the values of every row as text, in column order."""
    return frame.select(F.lit(source).alias("source"), F.array(*[F.col(c).cast("string") for c in frame.columns]).alias("cells"))


class Sources:
    """The raw tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def movies(self) -> DataFrame:
        return movies(self.spark, self.path("movies"))

    def credits(self) -> DataFrame:
        return credits(self.spark, self.path("credits"))

    def metadata(self) -> DataFrame:
        return metadata(self.spark, self.path("movie_metadata"))

    def chart(self) -> DataFrame:
        return chart(self.spark, self.path("top_grossing"))

    def landing(self) -> DataFrame:
        return landing(self.spark, self.path("landing_files"))
