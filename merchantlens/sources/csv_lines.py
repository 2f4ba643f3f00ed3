"""Merchant CSV deliveries held as lines: staging, RFC 4180 parsing and typing.

A delivery is a table of ``(file_name, line_no, line)``.  The job first writes
each file's lines, in order, as one CSV file into a staging folder, then reads
the staged files back as text and parses every line with Spark's own regular
expression functions, so the work stays in the JVM and spreads over the
file splits.  Line numbers are rebuilt from the split each row came from and
its position inside that split; a header is line 1 of its file.

Parsing rules: a leading byte-order mark and a line-final carriage return
belong to no field; empty lines are skipped; a quoted field may hold commas and
a doubled quote stands for one quote; an empty unquoted field is NULL and
``""`` is the empty string.  A line that is not valid RFC 4180 (for example a
backslash-escaped quote) or whose field count differs from its header's gives
no row and is reported by ``merchant_csv_rejects``.  Fields bind to columns by
the header names of their own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlens.schemas import MERCHANTS_SCHEMA, MissingColumnsError

# One RFC 4180 field: quoted with doubled inner quotes, or unquoted without quotes or commas.
FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",]*+'
VALID_LINE_PATTERN = r"^(?:" + FIELD_PATTERN + r")(?:,(?:" + FIELD_PATTERN + r"))*+$"
# Applied to a comma and the line, so that no match is empty, not even at an empty first field.
FIELDS_PATTERN = r",(" + FIELD_PATTERN + r")"
# Text a typed field must match: integers are an optional minus and digits; doubles
# are decimal or exponent notation, or one of inf, -inf and nan.
INTEGER_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^(?:-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|-inf|nan)$"
BYTE_ORDER_MARK = "﻿"


def stage_files(lines: DataFrame, folder: str) -> None:
    """Write each ``file_name``'s lines, in ``line_no`` order, as one text file under ``folder``.

    Rows are hash-partitioned by file and sorted inside each task, so every
    file is written whole by one task: ``<folder>/file_name=<name>/part-*.txt``.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(folder)
    )


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` read back from the staged text files.

    Within one split rows come in file order, so a row's line number is the
    number of lines in the earlier splits of its file plus its position in its
    own split.  Only the per-split counts, one row per split, are aggregated
    with a window.
    """
    text = spark.read.text(folder).select(
        "file_name",
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = text.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = text.join(offsets, ["file_name", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def _strip_line(line: Column, line_no: Column) -> Column:
    """Drop a final carriage return, and the byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(line, r"\r$", "")
    return F.when(line_no == F.lit(1), F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")).otherwise(no_cr)


def _decode(raw_field: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone; an empty unquoted field is NULL."""
    quoted = F.startswith(raw_field, F.lit('"'))
    inner = F.regexp_replace(F.substring(raw_field, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).when(raw_field == F.lit(""), F.lit(None)).otherwise(raw_field)


def tokenize(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (stripped), ``valid`` (RFC 4180) and ``fields`` (decoded values)."""
    text = _strip_line(F.col("line"), F.col("line_no"))
    staged = lines.select("file_name", "line_no", text.alias("text"))
    valid = F.col("text").rlike(VALID_LINE_PATTERN)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELDS_PATTERN), 1)
    fields = F.transform(raw_fields, _decode)
    return staged.select(
        "file_name", "line_no", "text", valid.alias("valid"), F.when(valid, fields).alias("fields")
    )


def headers(tokens: DataFrame) -> DataFrame:
    """``(file_name, header)``: the decoded names of each file's line 1."""
    return tokens.where(F.col("line_no") == F.lit(1)).select("file_name", F.col("fields").alias("header"))


def check_headers(hdr: DataFrame, required=("merchant_id",)) -> None:
    """Fail naming the files whose header lacks a required column (reads one row per file)."""
    for col in required:
        bad = hdr.where(~F.coalesce(F.array_contains("header", col), F.lit(False)))
        names = [r.file_name for r in bad.select("file_name").orderBy("file_name").limit(50).collect()]
        if names:
            more = bad.count() - len(names)
            listed = ", ".join(names) + (f" and {more} more" if more else "")
            raise MissingColumnsError(f"merchant CSV files {listed}", [col])


def data_lines(tokens: DataFrame, hdr: DataFrame) -> DataFrame:
    """Non-empty data lines joined to their file's header, with the field-count check."""
    data = tokens.where((F.col("line_no") > F.lit(1)) & (F.col("text") != F.lit("")))
    joined = data.join(hdr, "file_name", "left")
    return joined.withColumn("count_ok", F.size("fields") == F.size("header"))


def bind_fields(df: DataFrame, schema: T.StructType = MERCHANTS_SCHEMA) -> list[Column]:
    """For each column of ``schema``, the string field under that header name, or NULL."""
    cols = []
    for f in schema.fields:
        pos = F.array_position(F.col("header"), f.name)
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).alias(f.name))
    return cols


def parse_strings(lines: DataFrame, schema: T.StructType = MERCHANTS_SCHEMA) -> DataFrame:
    """Valid data lines as rows of string columns in ``schema`` order; checks headers first."""
    tokens = tokenize(lines)
    hdr = headers(tokens)
    check_headers(hdr)
    good = data_lines(tokens, hdr).where(F.col("valid") & F.col("count_ok"))
    return good.select(*bind_fields(good, schema))


def typed_field(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The value of a string field as ``dtype`` and whether the field is a bad value."""
    if isinstance(dtype, T.IntegerType):
        ok = col.rlike(INTEGER_PATTERN)
        value = F.when(ok, col.try_cast("int"))
        return value, col.isNotNull() & (col != F.lit("")) & ~(ok & value.isNotNull())
    if isinstance(dtype, T.DoubleType):
        ok = col.rlike(DOUBLE_PATTERN)
        value = F.when(ok, col.try_cast("double"))
        return value, col.isNotNull() & (col != F.lit("")) & ~ok
    return col, F.lit(False)


def parse_typed(lines: DataFrame, schema: T.StructType = MERCHANTS_SCHEMA) -> DataFrame:
    """Valid data lines typed by ``schema``; a field that does not fit its type is NULL, the row stays."""
    strings = parse_strings(lines, schema)
    return strings.select(*[typed_field(F.col(f.name), f.dataType)[0].alias(f.name) for f in schema.fields])


def rejects(lines: DataFrame, schema: T.StructType = MERCHANTS_SCHEMA) -> DataFrame:
    """Rejected data lines with the first reason: bad_quoting, field_count, bad_value; and the bad columns."""
    tokens = tokenize(lines)
    hdr = headers(tokens)
    data = data_lines(tokens, hdr)
    bound = data.select("file_name", "line_no", "valid", "count_ok", *bind_fields(data, schema))
    bad_flags = [F.when(typed_field(F.col(f.name), f.dataType)[1], F.lit(f.name)) for f in schema.fields]
    bad_cols = F.array_sort(F.filter(F.array(*bad_flags), lambda x: x.isNotNull()))
    reason = (
        F.when(~F.col("valid"), F.lit("bad_quoting"))
        .when(~F.coalesce(F.col("count_ok"), F.lit(False)), F.lit("field_count"))
        .when(F.size(bad_cols) > 0, F.lit("bad_value"))
    )
    out = bound.select(
        "file_name", "line_no", reason.alias("reason"),
        F.when(reason == F.lit("bad_value"), bad_cols).otherwise(F.array().cast("array<string>")).alias("bad_columns"),
    )
    return out.where(F.col("reason").isNotNull())
