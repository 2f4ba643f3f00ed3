"""Intermediate tables of the corpus jobs.

A step that several later steps read is written once to the folder that the
cluster shares (``spark.checkpoint.dir``), so a lost executor costs at most the
running stage, and the shuffle files behind it are freed as soon as it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.sources.workspace import new_run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back."""
    return _write(df, new_run_folder(df.sparkSession, name))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """The step tables of one run, which can free those that no later step reads."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}

    def write(self, df: DataFrame, step: str) -> DataFrame:
        self.paths[step] = new_run_folder(self.spark, f"{self.name}-{step}")
        return _write(df, self.paths[step])

    def free(self, *steps: str) -> None:
        """Delete the files that this run wrote for ``steps``."""
        jvm = self.spark.sparkContext._jvm
        for step in steps:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(step))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_key(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` plus ``text_hash`` and ``text_crc``, 96 bits that stand for the text (null counts as empty).

    Results that depend on the text alone are joined back by this key, so null
    and repeated document ids do no harm.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    return df.withColumns({"text_hash": F.xxhash64(value), "text_crc": F.crc32(value)})
