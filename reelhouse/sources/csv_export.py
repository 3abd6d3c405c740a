"""Catalogue and awards CSV exports, parsed from their raw lines.

The exports arrive as a table of physical lines (file, line_no, line).  Each
data line is one record; the header (line 1 of each file) names the columns.
Parsing is strict RFC 4180, written with Spark's regex functions so every
line is handled inside the JVM:

* a line must match ``field(,field)*`` where a field is either fully quoted
  (inner quotes doubled) or has no quote and no comma; anything else (an
  unbalanced or stray quote) is quarantined;
* fields are split at the commas outside quotes and unquoted;
* a field equal to a missing marker becomes NULL;
* typed columns must parse and fit their type, text columns their length.

Lines that fail any rule go to a quarantine table with their line_id and the
first reason found; blank lines are skipped.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from reelhouse.functions.columns import MISSING_MARKERS, strip_unicode, winner_flag
from reelhouse.schemas import AWARD_LIMITS, LISTING_COLUMNS, LISTING_LIMITS, LISTING_TYPES

CATALOGUE_PREFIX = "catalogue_export_"
AWARDS_PREFIX = "awards_export_"

# Headers of at most so many files are sent to every task.
BROADCAST_HEADERS = 10_000

CSV_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("file", StringType()),
    StructField("line_no", IntegerType()), StructField("line", StringType()),
])

# Award export columns in output order, with their Spark types.
AWARD_EXPORT_TYPES = {
    "nomid": "string", "ceremony": "int", "year": "string", "class": "string",
    "canonicalcategory": "string", "category": "string", "film": "string",
    "filmid": "string", "name": "string", "nomineeids": "string", "winner": "string",
}

# Possessive repeats: a field of any length is matched without backtracking or recursion.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = f"^{_FIELD}(?:,{_FIELD})*+$"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw line table, read with its declared schema."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def _unquote(field: Column) -> Column:
    """A field without its enclosing quotes, doubled inner quotes undone."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_record(line: Column) -> Column:
    """Fields of a well-formed record, unquoted, with missing markers as NULL."""
    def clean(f: Column) -> Column:
        body = _unquote(f)
        return F.when(body.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(body)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(fields, clean)


def _header_names(line: Column, lower: bool) -> Column:
    """Header names without a byte-order mark, quotes and outer white space; padding may stand around the quotes."""
    text = F.regexp_replace(line, "^\ufeff", "")
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), F.lit(1))
    fields = F.when(text.rlike(_RECORD), quoted).otherwise(F.split(text, ",", -1))

    def name(f: Column) -> Column:
        s = strip_unicode(_unquote(strip_unicode(f)))
        return F.lower(s) if lower else s

    return F.transform(fields, name)


def _integral(v: Column, spark_type: str) -> tuple[Column, Column]:
    """(value, ok) for an integer field that may carry a .0 fraction."""
    d = F.when(v.rlike(_NUMBER), v).try_cast("decimal(38,10)")
    whole = F.when(d == F.floor(d), d)
    value = whole.try_cast(spark_type)
    ok = v.isNull() | value.isNotNull()
    return value, ok


def _decimal(v: Column, spark_type: str) -> tuple[Column, Column]:
    d = F.when(v.rlike(_NUMBER), v).try_cast("decimal(38,10)")
    value = d.try_cast(spark_type)
    ok = v.isNull() | (value.isNotNull() & (value.cast("decimal(38,10)") == d))
    return value, ok


def _typed(v: Column, spark_type: str) -> tuple[Column, Column]:
    if spark_type in ("int", "bigint"):
        return _integral(v, spark_type)
    if spark_type.startswith("decimal"):
        return _decimal(v, spark_type)
    return v, F.lit(True)


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer may inline an expensive expression into every later
    expression that reads it (here: the parsed field array, read by each
    column and each check).  A generator is a boundary it does not inline
    across, so the columns come out of a one-element ``inline``.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))


def parse_export(lines: DataFrame, prefix: str, types: Mapping[str, str],
                 limits: Mapping[str, int], lower_header: bool,
                 required: tuple[str, ...] = ()) -> DataFrame:
    """Parse the exports whose file name starts with ``prefix``.

    Returns line_id, file, line_no, the ``types`` columns in order, and for
    rejected lines the line and the reason.
    """
    mine = lines.where(F.col("file").startswith(prefix))
    headers = (mine.where(F.col("line_no") == 1)
               .select("file", _header_names(F.col("line"), lower_header).alias("_header")))
    # One export may hold most lines, which need not be moved to meet their header.
    if headers.limit(BROADCAST_HEADERS + 1).count() <= BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    body = (mine.where((F.col("line_no") > 1) & (strip_unicode(F.col("line")) != ""))
            .join(headers, "file", "left"))
    parsed = evaluate_once(body, {
        "_shape_ok": F.col("line").rlike(_RECORD),
        "_fields": F.when(F.col("line").rlike(_RECORD), split_record(F.col("line")))})

    raws, values, oks, checks = {}, {}, {}, []
    for name in types:
        pos = F.array_position(F.col("_header"), F.lit(name))
        raws[f"_raw_{name}"] = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        checks.append((F.lit(f"column {name} missing from header"), pos == 0))
    parsed = evaluate_once(parsed, raws)
    for name, spark_type in types.items():
        value, ok = _typed(F.col(f"_raw_{name}"), spark_type)
        values[name], oks[f"_ok_{name}"] = value, ok
    parsed = evaluate_once(parsed, {**{f"_v_{n}": v for n, v in values.items()}, **oks})
    for name in types:
        value = F.col(f"_v_{name}")
        checks.append((F.lit(f"bad value in {name}"), ~F.col(f"_ok_{name}")))
        if name in limits:
            checks.append((F.lit(f"{name} longer than {limits[name]}"),
                           F.coalesce(F.length(value) > limits[name], F.lit(False))))
    for name in required:
        checks.append((F.lit(f"{name} is missing"), F.col(f"_v_{name}").isNull()))

    n_expected = len(types)
    reason = F.when(F.col("_header").isNull(), F.lit("file has no header")) \
        .when(~F.col("_shape_ok"), F.lit("malformed quoting")) \
        .when(F.size("_fields") != F.size("_header"), F.lit("field count differs from header")) \
        .when(F.size("_header") != n_expected, F.lit(f"header does not have {n_expected} columns"))
    for text, bad in checks:
        reason = reason.when(bad, text)
    rejected = F.col("_reason").isNotNull()
    return evaluate_once(parsed, {"_reason": reason.otherwise(F.lit(None))}).select(
        "line_id", "file", "line_no", *[F.col(f"_v_{n}").cast(t).alias(n) for n, t in types.items()],
        F.when(rejected, F.col("line")).alias("line"), F.col("_reason").alias("reason"))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of a parsed export."""
    return (parsed.where(F.col("reason").isNull()).drop("line_id", "line", "reason"),
            parsed.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "line", "reason"))


def _catalogue_records(lines: DataFrame) -> DataFrame:
    types = {c: LISTING_TYPES[c] for c in LISTING_COLUMNS}
    return parse_export(lines, CATALOGUE_PREFIX, types, LISTING_LIMITS, lower_header=False)


def _award_records(lines: DataFrame) -> DataFrame:
    return parse_export(lines, AWARDS_PREFIX, AWARD_EXPORT_TYPES, AWARD_LIMITS,
                        lower_header=True, required=("nomid",))


def parse_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed catalogue rows and quarantined catalogue lines."""
    return split_rejects(_catalogue_records(lines))


def parse_awards(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed award rows (winner kept as text) and quarantined award lines."""
    return split_rejects(_award_records(lines))


def _load(parsed: DataFrame, path: str) -> DataFrame:
    """Store a parsed export in one pass, rejected lines in a folder of their own; return the typed rows."""
    (parsed.withColumn("rejected", F.col("reason").isNotNull())
     .write.partitionBy("rejected").parquet(path))
    stored = parsed.sparkSession.read.schema(StructType([*parsed.schema, StructField("rejected", BooleanType())])).parquet(path)
    return split_rejects(stored.where(~F.col("rejected")).drop("rejected"))[0]


def load_catalogue_csv(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the catalogue export, write typed rows and quarantine, return the typed rows."""
    return _load(_catalogue_records(lines), os.path.join(out_dir, "catalogue_export"))


def load_awards_csv(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the awards export, write typed rows and quarantine, return the typed rows."""
    return _load(_award_records(lines), os.path.join(out_dir, "awards_export"))


def clean_winner_flag(awards_rows: DataFrame) -> DataFrame:
    """file, line_no, nomid and the loose 0/1 winner flag of parsed award rows."""
    return awards_rows.select("file", "line_no", "nomid", winner_flag(F.col("winner")).alias("flag"))


# ------------------------------------------------------- files on storage

def read_csv_source(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read headed, quoted CSV files as text columns, plus their unreadable lines.

    For exports stored as files rather than as a line table; all files of
    ``path`` have the same header.  The files are split across tasks by line
    and parsed by the rules above.  Header names are stripped of outer white
    space and a byte-order mark before binding to ``columns``.  Returns
    (rows, rejects) where rejects carry each line that is malformed or has
    more or fewer fields than the header.
    """
    names = trim_headers(spark.read.option("header", True).csv(path)).columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"CSV files at {path} lack columns {missing}")
    lines = spark.read.text(path).withColumnRenamed("value", "line").where(
        (strip_unicode(F.col("line")) != "")
        & (_header_names(F.col("line"), lower=False) != F.array(*map(F.lit, names))))
    parsed = evaluate_once(lines, {"fields": F.when(F.col("line").rlike(_RECORD), split_record(F.col("line")))})
    whole = F.coalesce(F.size("fields") == len(names), F.lit(False))
    return (parsed.where(whole).select(*(F.col("fields")[names.index(c)].alias(c) for c in columns)),
            parsed.where(~whole).select("line"))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space and a byte-order mark from every column name."""
    return df.toDF(*[c.lstrip("﻿").strip() for c in df.columns])


def stage_raw(df: DataFrame, types: Mapping[str, str],
              limits: Mapping[str, int] = {}) -> tuple[DataFrame, DataFrame]:
    """Type text columns by name; return (typed rows, violations).

    A value that does not parse or fit its type, or text over its limit,
    sends the row to the violations with the column and the raw value.
    """
    staged = df
    checks = []
    for name, spark_type in types.items():
        value, ok = _typed(F.col(name), spark_type)
        staged = staged.withColumn(f"_v_{name}", value).withColumn(f"_ok_{name}", ok)
        checks.append((name, ~F.col(f"_ok_{name}")))
        if name in limits:
            checks.append((name, F.coalesce(F.length(F.col(f"_v_{name}")) > limits[name], F.lit(False))))
    bad_column = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        bad_column = F.when(bad, F.lit(name)).otherwise(bad_column)
    staged = staged.withColumn("_bad", bad_column)
    typed = staged.where(F.col("_bad").isNull()).select(
        *[F.col(f"_v_{n}").cast(t).alias(n) for n, t in types.items()])
    violations = staged.where(F.col("_bad").isNotNull()).select(
        F.col("_bad").alias("column"),
        F.element_at(F.map_from_arrays(F.array(*[F.lit(n) for n in types]),
                                       F.array(*[F.col(n).cast("string") for n in types])),
                     F.col("_bad")).alias("value"))
    return typed, violations
