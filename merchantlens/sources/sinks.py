"""Sinks: CSV and Parquet folders, the quarantine and the published result set.

Every write replaces the target folder's content (``mode('overwrite')``).
Spark's file committer publishes a job's files only at commit, so a reader
never sees the files of a stopped write as part of the table.  CSV follows
RFC 4180 (a quote inside a field is doubled), writes NULL as an empty field and
the empty string as ``""``, and keeps edge spaces.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.sources.tables import scan_csv_typed

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")
# Rows of one CSV file, which a single task reads back.
ROWS_PER_CSV_FILE = 1_000_000
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def check_format(fmt: str) -> str:
    """``fmt`` if it is a supported output format, else ``ValueError``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format: {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def csv_writer(df: DataFrame):
    """A headered, RFC 4180, UTF-8 CSV writer that replaces the folder."""
    return (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
    )


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as headered CSV part files into ``path``.

    ``single_file`` funnels the rows through one task into one file, keeping an
    ordered table's order; use it for bounded results only.
    """
    if single_file:
        csv_writer(df.coalesce(1)).csv(path)
    else:
        csv_writer(df).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into ``path``, spread over as many files as it has partitions."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str, fmt: str, *, single_file: bool = False) -> None:
    """Write ``df`` in ``fmt``."""
    check_format(fmt)
    if fmt == "csv":
        write_csv(df, path, single_file=single_file)
    else:
        write_parquet(df.coalesce(1) if single_file else df, path)


def read_back(spark: SparkSession, path: str, fmt: str, like: DataFrame) -> DataFrame:
    """The table written at ``path``, typed like ``like``."""
    if fmt == "csv":
        return scan_csv_typed(spark, path, like.schema)
    return spark.read.parquet(path)


def write_quarantine(classified: DataFrame, path: str) -> None:
    """Write every rejected row, with all its columns, partitioned by ``status``.

    The whole quarantine is replaced (static partition overwrite), so a reason
    with no rows in this run leaves no folder behind from an earlier one.
    """
    rejected = classified.where(F.col("status") != F.lit("clean"))
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status")
        .parquet(path)
    )


@dataclass(frozen=True)
class Outcome:
    table: str
    row_count: int | None
    status: str


MANIFEST_SCHEMA = "table string, row_count bigint, status string"


def clear_table(spark: SparkSession, path: str, fmt: str) -> None:
    """Replace what a result folder holds with an empty table, so that no reader takes an earlier run's rows for current ones."""
    write_table(spark.createDataFrame([], "failed string"), path, fmt)


def publish_results(spark: SparkSession, tables, folder: str, fmt: str = "csv", *, single_file=()) -> DataFrame:
    """Write each ``(name, DataFrame)`` to ``<folder>/<name>`` and return the manifest.

    The format is checked before anything is written.  A table whose plan or
    write fails is reported as ``failed`` with a NULL row count, and the
    remaining tables are still written; its folder keeps no rows of an earlier run.  Row counts are read back from what was
    written.  ``single_file`` names the tables to write as one ordered file.
    """
    check_format(fmt)
    outcomes = []
    for name, build in tables:
        path = f"{folder.rstrip('/')}/{name}"
        try:
            df = build() if callable(build) else build
            write_table(df, path, fmt, single_file=name in single_file)
            rows = read_back(spark, path, fmt, df).count()
            outcomes.append(Outcome(name, rows, "written"))
        except Exception as err:
            log.error("result table %s was not written: %s", name, err)
            outcomes.append(Outcome(name, None, "failed"))
            clear_table(spark, path, fmt)
    return spark.createDataFrame([(o.table, o.row_count, o.status) for o in outcomes], MANIFEST_SCHEMA)
