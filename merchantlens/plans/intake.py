"""Taking in a merchant CSV delivery file by file: load, quarantine or refuse, and report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.schemas import MERCHANTS_SCHEMA, REQUIRED_MERCHANT_COLUMNS
from merchantlens.sources.csv_lines import bind_fields, data_lines, headers, tokenize, typed_field
from merchantlens.sources.workspace import written


def take_in_delivery(lines: DataFrame, folder: str, required=REQUIRED_MERCHANT_COLUMNS) -> DataFrame:
    """Load the files of ``lines`` that have the required columns, and return one report row per file.

    ``<folder>/merchants`` gets the loaded rows, typed, and ``<folder>/quarantine`` the unreadable lines with file, line number
    and reason; both replace what an earlier run wrote.  A file whose header lacks a required column, or cannot be read, is
    refused whole and stops no other file.  Other absent columns are NULL.
    """
    tokens = tokenize(lines)
    names = F.array(*[F.lit(f.name) for f in MERCHANTS_SCHEMA.fields])
    header = F.coalesce("header", F.array().cast("array<string>"))
    files = headers(tokens).select("file_name", header.alias("header"), F.array_sort(F.array_except(names, header)).alias("missing_columns"))
    refused = F.arrays_overlap("missing_columns", F.array(*[F.lit(c) for c in required]))
    files = written(files.withColumn("refused", refused), "delivery-headers")

    accepted = files.where(~F.col("refused")).select("file_name", "header")
    data = data_lines(tokens.join(accepted.select("file_name"), "file_name", "left_semi"), accepted)
    reason = F.when(~F.col("valid"), "bad_quoting").when(~F.coalesce("count_ok", F.lit(False)), "field_count")
    bound = data.select("file_name", "line_no", reason.alias("reason"), F.struct(*bind_fields(data)).alias("text"))
    typed = [(f.name, *typed_field(F.col(f"text.{f.name}"), f.dataType)) for f in MERCHANTS_SCHEMA.fields]
    bad = F.lit(False)
    for _, _, unfit in typed:
        bad = bad | F.coalesce(unfit, F.lit(False))
    parsed = bound.select("file_name", "line_no", "reason", bad.alias("bad_value"), F.struct(*[v.alias(n) for n, v, _ in typed]).alias("merchant"))
    parsed = written(parsed, "delivery-lines")
    parsed.where("reason IS NULL").select("merchant.*").write.mode("overwrite").parquet(f"{folder}/merchants")
    parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason").write.mode("overwrite").parquet(f"{folder}/quarantine")

    filled = tokens.where((F.col("line_no") > 1) & (F.col("text") != "")).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    read = F.col("reason").isNull()
    counts = parsed.groupBy("file_name").agg(
        F.count_if(read).alias("loaded_rows"), F.count_if(~read).alias("unreadable_lines"), F.count_if(read & F.col("bad_value")).alias("bad_value_lines")
    )
    report = files.join(filled, "file_name", "left").join(counts, "file_name", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("data_lines", "loaded_rows", "unreadable_lines", "bad_value_lines")]
    return report.select("file_name", F.when(F.col("refused"), "refused").otherwise("loaded").alias("status"), "missing_columns", *numbers)
