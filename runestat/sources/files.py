"""File sources and sinks: Parquet tables, keyed keyword lines, count files, CSV, HTML.

All paths are Hadoop-compatible URIs (local, HDFS, object stores).  Writers
never force a single output file; callers who need one can repartition first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat.functions.keys import make_key
from runestat.sources import versioned

# Most names, and about as many bytes of text, that a task handles at once when it lists or reads whole files.
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, as a ``value`` column."""
    return spark.read.text(path)


# ---------------------------------------------------------------- keyed lines


def keyed_line(category: Column, level: Column, keywords: Column) -> Column:
    """``<category_with_underscores>_<level> kw kw ...``; no trailing space."""
    return F.concat_ws(" ", make_key(category, level), keywords)


def write_keyed_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one keyed line per row of (category, level, keywords)."""
    df.select(keyed_line(F.col("category"), F.col("level"), F.col("keywords")).alias("value")).write.mode(
        mode
    ).text(path)


# ---------------------------------------------------------------- count files

# One line of a count file: 'class_level','keyword',n with ' doubled inside
# fields; readers also accept ', ' between fields.
COUNT_LINE_PATTERN = r"^'((?:[^']++|'')*+)', ?'((?:[^']++|'')*+)', ?([0-9]+)\z"


def _quote(field: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(field, F.lit("'"), F.lit("''")), F.lit("'"))


def count_line(class_level: Column, keyword: Column, n: Column) -> Column:
    """Format ``'class_level','keyword',n``, doubling any ``'`` inside a field."""
    return F.concat_ws(",", _quote(class_level), _quote(keyword), n.cast("string"))


def write_count_file(counts: DataFrame, path: str) -> None:
    """Write (category, level, keyword, n) rows as a count file into a new folder.

    Fails when ``path`` already exists, so an earlier result is never mixed
    with a new one.
    """
    lines = counts.select(
        count_line(make_key(F.col("category"), F.col("level")), F.col("keyword"), F.col("n")).alias("value")
    )
    lines.write.mode("errorifexists").text(path)


def read_count_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a count file written by :func:`write_count_file`.

    Returns (class_level, keyword, n) with doubled quotes undone; the empty
    keyword reads as ``''``.  A line that does not parse raises an error; use
    :func:`runestat.operators.count_files.parse_count_lines` for files written by
    other tools.
    """
    # Only a line feed ends a line, so a carriage return inside a field survives.
    pat = COUNT_LINE_PATTERN
    checked = F.when(F.col("value").rlike(pat), F.col("value")).otherwise(F.raise_error(F.concat(F.lit("not a count line: "), "value")))
    raw = spark.read.text(path, lineSep="\n").select(checked.alias("value"))

    def unq(c: Column) -> Column:
        return F.replace(c, F.lit("''"), F.lit("'"))

    return raw.select(
        unq(F.regexp_extract("value", pat, 1)).alias("class_level"),
        unq(F.regexp_extract("value", pat, 2)).alias("keyword"),
        F.regexp_extract("value", pat, 3).cast("bigint").alias("n"),
    )


def fingerprint(df: DataFrame) -> int:
    """A number that changes when the files ``df`` reads are replaced, added to or removed."""
    parts = df.select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return parts.agg(F.coalesce(F.bit_xor(F.xxhash64(*parts.columns)), F.lit(0))).first()[0]


# ---------------------------------------------------------------- CSV and HTML


def read_csv_with_header(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Read CSV with a header row, standard double-quote quoting, types inferred.

    Quoted fields may hold line breaks, so a file is read by one task; a large
    table should come as a folder of many files.
    """
    return spark.read.csv(
        path, header=True, inferSchema=infer_schema, quote='"', escape='"', multiLine=True
    )


def write_csv_with_header(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, overwriting; one file only when asked for."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").csv(path, header=True, quote='"', escape='"')


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: (file_name, content), reading each file whole.

    A folder on a disk that every machine reaches under the same path may hold
    millions of files: one task reads their names in a stream, and all tasks
    read the files, so no machine keeps a list of them.  Folders in other
    stores go through Spark's own reader, which lists them in Spark's driver.
    """
    fs, folder, _ = versioned.filesystem(spark, path)
    if fs.getUri().getScheme() == "file" and fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
        return _read_mounted_files(spark, fs.makeQualified(folder).toUri().getPath())
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def _read_mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of the files in ``folder`` and its ``key=value`` subfolders, hidden ones left out."""

    def places(below: str = "") -> Iterator[str]:
        with os.scandir(os.path.join(folder, below)) as entries:
            for entry in entries:
                name = entry.name
                if name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_"):
                    continue
                if not entry.is_dir():
                    yield below + name
                elif "=" in name:
                    yield from places(f"{below}{name}/")

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            found = places()
            while some := list(islice(found, NAMES_PER_BATCH)):
                yield pa.record_batch({"place": some})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, contents, size = [], [], 0
            for place in batch["place"].to_pylist():
                with pa.input_stream(os.path.join(folder, place)) as file:
                    contents.append(file.read())
                names.append(os.path.basename(place))
                size += len(contents[-1])
                if size >= BYTES_PER_BATCH:
                    yield pa.record_batch({"file_name": names, "content": contents})
                    names, contents, size = [], [], 0
            if names:
                yield pa.record_batch({"file_name": names, "content": contents})

    # A given number of partitions stays: names are small, and by their size alone few tasks would read all files.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.range(0, 1, numPartitions=1).mapInArrow(list_files, "place string").repartition(tasks, "place")
    return listed.mapInArrow(read_files, "file_name string, content binary").withColumn("content", F.col("content").cast("string"))


def schema_report(df: DataFrame) -> DataFrame:
    """(position, name, type) of each column, 1-based, types in Spark SQL spelling."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string")
