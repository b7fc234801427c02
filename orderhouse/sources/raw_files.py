"""Raw CSV folders: catalog, encoding detection, profiling, type inference
and typed loading into staging tables.

A raw folder holds one CSV file with a header per table, named
``<table>.csv`` (lower-case extension; subfolders are ignored).  Files are
UTF-8 unless some byte sequence is not valid UTF-8, in which case they are
read as ISO-8859-1.  Every pass is a distributed scan: the catalog lists
files without reading them, the probe validates raw lines, and profiling and
inference are one aggregate per file over all columns.  Only files with line
breaks inside quotes are read whole by one task, since they cannot be split.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orderhouse.functions.moments import (
    INTEGER_PATTERN, NUMBER_PATTERN, is_moment_column, is_numeric_column, parse_moment, parse_number)
from orderhouse.sources.folders import matching_files
from orderhouse.sources.store import TableStore

log = logging.getLogger(__name__)

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Text layouts accepted as DATETIME by type inference, by the mark between the parts of their date.
DATETIME_FORMATS = {"/": "M/d/yyyy h:mm:ss a", "-": "yyyy-MM-dd HH:mm:ss"}

SPARK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "DATETIME": "timestamp_ntz", "TEXT": "string"}


def csv_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, file_name, size_bytes, path)`` of the folder's ``*.csv`` files, empty ones too.

    Lists file metadata only (no content is read).  A missing folder raises.
    """
    rows = [(f.table, f"{f.table}.csv", f.size, f.path) for f in list_files(spark, folder)]
    return spark.createDataFrame(rows, "table_name string, file_name string, size_bytes bigint, path string")


@dataclass(frozen=True)
class RawFile:
    table: str
    path: str
    size: int


def list_files(spark: SparkSession, folder: str) -> list[RawFile]:
    """The catalog on the driver: one small row per file."""
    spark.read.format("binaryFile").load(folder)  # Raises if there is no such folder.
    return [RawFile(path.split("/")[-1].removesuffix(".csv"), path, size)
            for path, size in matching_files(spark, f"{folder.rstrip('/')}/*.csv")]


def filled_files(spark: SparkSession, folder: str) -> list[RawFile]:
    """Files that have at least a header, and so columns."""
    return [f for f in list_files(spark, folder) if f.size]


@dataclass(frozen=True)
class Layout:
    """How a file is read: its encoding, and whether fields hold line breaks."""

    encoding: str = UTF8
    multi_line: bool = False


def _probe(spark: SparkSession, files: list[RawFile]) -> DataFrame:
    """Invalid lines and lines that end inside quotes, per file, in one scan of raw lines."""
    names = "table_name string, n_invalid_lines bigint, n_open_lines bigint"
    if not files:
        return spark.createDataFrame([], names)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = spark.read.text([f.path for f in files]).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1).alias("table_name"),
        (~F.expr("is_valid_utf8(value)")).alias("invalid"), (quotes % 2 == 1).alias("open"))
    found = lines.groupBy("table_name").agg(F.count_if("invalid").alias("n_invalid_lines"), F.count_if("open").alias("n_open_lines"))
    every = spark.createDataFrame([(f.table,) for f in files], "table_name string")
    return every.join(found, "table_name", "left").fillna(0, ["n_invalid_lines", "n_open_lines"])


def encoding_probe(spark: SparkSession, files: list[RawFile]) -> DataFrame:
    """``(table_name, is_valid_utf8, encoding, n_invalid_lines)`` per file."""
    valid = F.col("n_invalid_lines") == 0
    return _probe(spark, files).select("table_name", valid.alias("is_valid_utf8"),
                                       F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"), "n_invalid_lines")


def layouts(spark: SparkSession, files: list[RawFile]) -> dict[str, Layout]:
    """How to read each table's file."""
    return {r["table_name"]: Layout(LATIN1 if r["n_invalid_lines"] else UTF8, r["n_open_lines"] > 0)
            for r in _probe(spark, files).collect()}


def _read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    return spark.read.options(header=True, encoding=layout.encoding, multiLine=layout.multi_line, escape='"', inferSchema=False,
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=False).csv(path)


def read_text_columns(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Every column as text; empty fields (quoted or not) are null."""
    df = _read_csv(spark, path, layout)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def _file_order() -> Column:
    return F.struct(F.col("_metadata.file_block_start").alias("b"),
                    F.monotonically_increasing_id().alias("r"))


def profile_file(spark: SparkSession, f: RawFile, layout: Layout) -> DataFrame:
    """Per column: position, file shape and the first non-empty field in file order."""
    raw = _read_csv(spark, f.path, layout)
    cols = raw.columns
    ordered = raw.withColumn("__o", _file_order())
    firsts = ordered.agg(F.count(F.lit(1)).alias("__n"), *[
        F.min(F.when(F.col(f"`{c}`").isNotNull() & (F.col(f"`{c}`") != ""),
                     F.struct(F.col("__o").alias("o"), F.col(f"`{c}`").alias("v")))).alias(f"__c{i}")
        for i, c in enumerate(cols)])
    stacked = firsts.select("__n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"__c{i}.v").alias("first_value"))
        for i, c in enumerate(cols)])).alias("s"))
    return stacked.select(F.lit(f.table).alias("table_name"), "s.column_name", "s.position",
                          F.col("__n").alias("n_rows"), F.lit(len(cols)).alias("n_columns"),
                          "s.first_value")


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    files = filled_files(spark, folder)
    read_as = layouts(spark, files)
    return reduce(DataFrame.unionByName, [profile_file(spark, f, read_as[f.table]) for f in files])


def _is_datetime_text(c: Column) -> Column:
    """Date-time text; each parser only sees text shaped like its dates, since failing on a text is slow."""
    parsed = reduce(lambda a, b: a | b, [parse_moment(F.when(c.contains(mark), c), fmt).isNotNull()
                                         for mark, fmt in DATETIME_FORMATS.items()])
    shaped = (F.length(c) > 8) & c.contains(":") & c.rlike("[0-9]")
    return F.when(shaped, parsed).otherwise(F.lit(False))


def infer_types(text: DataFrame, named: Mapping[str, Conversion] | None = None) -> DataFrame:
    """``(column_name, position, inferred_type)`` from every non-empty value.

    First match wins: no value TEXT; all integers BIGINT, or TEXT if one is
    too long for it; all decimal numbers DOUBLE; all date-time text DATETIME;
    else TEXT.  One aggregate of five counters per column.

    ``named`` holds the conversions of columns that need no inference; their
    type is null here.  If it is given, the same aggregate also counts each
    column's non-empty fields, ``n_values``, and those that become null when
    they are stored, ``n_lost``.
    """
    cols = text.columns
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs.append(F.count(v).alias(f"n{i}"))
        if named is not None:
            aggs.append(F.count(named[c].value if c in named else parse_number(v)).alias(f"k{i}"))
        if not named or c not in named:
            aggs += [F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
                     F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNull()).alias(f"l{i}"),
                     F.count_if(v.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
                     F.count_if(_is_datetime_text(v)).alias(f"t{i}")]
    counts = text.agg(*aggs)

    def kind(i: int) -> Column:
        n = F.col(f"n{i}")
        return (F.when(n == 0, F.lit("TEXT"))
                .when(F.col(f"i{i}") == n, F.when(F.col(f"l{i}") == 0, F.lit("BIGINT")).otherwise(F.lit("TEXT")))
                .when(F.col(f"d{i}") == n, F.lit("DOUBLE")).when(F.col(f"t{i}") == n, F.lit("DATETIME"))
                .otherwise(F.lit("TEXT")))

    def found(i: int, c: str) -> Column:
        by_name = bool(named) and c in named
        inferred = F.lit(None).cast("string") if by_name else kind(i)
        fields = [F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), inferred.alias("inferred_type")]
        if named is not None:
            lost = F.col(f"n{i}") - F.col(f"k{i}")
            # Integers and text are stored whole, or the column would have another type.
            fields += [F.col(f"n{i}").alias("n_values"),
                       (lost if by_name else F.when(inferred == "DOUBLE", lost).otherwise(0)).alias("n_lost")]
        return F.struct(*fields)

    return counts.select(F.explode(F.array(*[found(i, c) for i, c in enumerate(cols)])).alias("s")).select("s.*")


def infer_folder(spark: SparkSession, folder: str) -> DataFrame:
    files = filled_files(spark, folder)
    enc = layouts(spark, files)
    parts = [infer_types(read_text_columns(spark, f.path, enc[f.table]))
             .select(F.lit(f.table).alias("table_name"), "*") for f in files]
    return reduce(DataFrame.unionByName, parts)


class Conversion(NamedTuple):
    """Which rule types a column, the type it gets, and its values."""

    column: str
    rule: str
    spark_type: str
    value: Column


def named_conversions(text: DataFrame, exempt: Collection[str] = ()) -> dict[str, Conversion]:
    """Moments and numbers by name, without the ``exempt`` columns."""
    out = {}
    for c in text.columns:
        v = F.col(f"`{c}`")
        if c not in exempt and is_moment_column(c):
            out[c] = Conversion(c, "timestamp", "timestamp_ntz", parse_moment(v))
        elif c not in exempt and is_numeric_column(c):
            out[c] = Conversion(c, "number", "double", parse_number(v))
    return out


def conversions(text: DataFrame, inferred: dict[str, str], exempt: Collection[str] = ()) -> list[Conversion]:
    """Staging columns: moments by name, numbers by name, else and for ``exempt`` columns by what their values are."""
    named = named_conversions(text, exempt)
    out = []
    for c in text.columns:
        v = F.col(f"`{c}`")
        if c in named:
            out.append(named[c])
        elif inferred.get(c) == "BIGINT":
            out.append(Conversion(c, "inferred", "bigint", v.try_cast("bigint")))
        elif inferred.get(c) == "DOUBLE":
            out.append(Conversion(c, "inferred", "double", parse_number(v)))
        else:
            out.append(Conversion(c, "inferred", "string", v))
    return out


def staging_projection(text: DataFrame, inferred: dict[str, str], exempt: Collection[str] = ()) -> list[Column]:
    return [c.value.alias(c.column) for c in conversions(text, inferred, exempt)]


class Loaded(NamedTuple):
    """A file that was tried; without ``conversions`` it failed."""

    file: RawFile
    encoding: str | None
    n_rows: int | None = None
    conversions: list[Conversion] | None = None
    losses: dict[str, tuple[int, int]] | None = None


def load_folder(spark: SparkSession, folder: str, store: TableStore, exempt: Mapping[str, Collection[str]] | None = None,
                parallel_files: int = 4, count_losses: bool = False) -> list[Loaded]:
    """Load every raw file into a typed staging table.

    ``exempt`` names columns by table that are not converted by their names.
    A file that cannot be read or stored is reported, and the others load.
    With ``count_losses``, ``losses`` holds each column's non-empty fields and
    those stored as null.
    """
    files = list_files(spark, folder)
    try:
        known = layouts(spark, files)
    except Exception as exc:  # some file cannot be read; each is then probed alone
        log.warning("probing %s as a whole failed: %s", folder, exc)
        known = {}

    def load(f: RawFile) -> Loaded:
        encoding = None
        try:
            layout = known.get(f.table) or layouts(spark, [f])[f.table]
            encoding = layout.encoding
            text = read_text_columns(spark, f.path, layout)
            by_value = (exempt or {}).get(f.table, ())
            named = named_conversions(text, by_value)
            if count_losses:
                found = infer_types(text, named).collect()
            else:  # only columns that their names do not type are read here
                others = [f"`{c}`" for c in text.columns if c not in named]
                found = infer_types(text.select(*others)).collect() if others else []
            columns = conversions(text, {r["column_name"]: r["inferred_type"] for r in found}, by_value)
            losses = {r["column_name"]: (r["n_values"], r["n_lost"]) for r in found} if count_losses else None
            return Loaded(f, encoding, store.publish(f.table, text.select(*(c.value.alias(c.column) for c in columns))), columns, losses)
        except Exception as exc:  # a bad file is reported; the folder load goes on
            log.warning("ingest of %s failed: %s", f.path, exc)
            return Loaded(f, encoding)

    # Files load as independent Spark jobs submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, parallel_files)) as pool:
        return list(pool.map(load, files))


def ingest_folder(spark: SparkSession, folder: str, store: TableStore,
                  exempt: Mapping[str, Collection[str]] | None = None) -> DataFrame:
    """Load a folder and report each file: ``table_name, encoding, n_rows, n_columns, status``."""
    report = [(x.file.table, x.encoding, x.n_rows, None if x.conversions is None else len(x.conversions),
               "failed" if x.conversions is None else "loaded") for x in load_folder(spark, folder, store, exempt)]
    return spark.createDataFrame(report, "table_name string, encoding string, n_rows bigint, n_columns int, status string")


def conversion_report(spark: SparkSession, folder: str, store: TableStore,
                      exempt: Mapping[str, Collection[str]] | None = None) -> DataFrame:
    """Load a folder and report what each column lost.

    One row per column of each loaded file: ``table_name, column_name, rule,
    column_type``, its non-empty fields ``n_values`` and those stored as null,
    ``n_lost``.
    """
    report = [(x.file.table, c.column, c.rule, c.spark_type, *x.losses[c.column])
              for x in load_folder(spark, folder, store, exempt, count_losses=True) for c in x.conversions or ()]
    return spark.createDataFrame(report, "table_name string, column_name string, rule string, column_type string, n_values bigint, n_lost bigint")


def create_typed_tables(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Create empty staging tables with the inferred types; describe them."""
    inferred = infer_folder(spark, folder).collect()
    by_table: dict[str, list] = {}
    for r in inferred:
        by_table.setdefault(r["table_name"], []).append(r)
    rows = []
    for table, cols in sorted(by_table.items()):
        cols.sort(key=lambda r: r["position"])
        ddl = ", ".join(f"`{r['column_name']}` {SPARK_TYPES[r['inferred_type']]}" for r in cols)
        store.create_empty(table, StructType.fromDDL(ddl))
        for pos, col in enumerate(spark.catalog.listColumns(f"{store.database}.{table}"), start=1):
            rows.append((table, col.name, pos, DataType.fromDDL(col.dataType).simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, spark_type string")


def numeric_coercion_report(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Per numeric-named column: values present, parsed and lost."""
    files = [f for f in filled_files(spark, folder) if tables is None or f.table in tables]
    enc = layouts(spark, files)
    parts = []
    for f in files:
        text = read_text_columns(spark, f.path, enc[f.table])
        cols = [c for c in text.columns if is_numeric_column(c)]
        if not cols:
            continue
        agg = text.agg(*[x for i, c in enumerate(cols) for x in (
            F.count(F.col(f"`{c}`")).alias(f"v{i}"), F.count(parse_number(F.col(f"`{c}`"))).alias(f"p{i}"))])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(f.table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"v{i}").alias("n_values"), F.col(f"p{i}").alias("n_parsed"))
            for i, c in enumerate(cols)])).alias("s")).select("s.*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("n_lost", F.col("n_values") - F.col("n_parsed"))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = UTF8) -> DataFrame:
    """Read one raw file into the given column types.

    Moment-named text columns are parsed from export text into
    ``timestamp_ntz``; numbers must be plain decimal text; other columns are
    cast to their schema type.  Unreadable values become null.
    """
    broken = layouts(spark, [RawFile(path.split("/")[-1].removesuffix(".csv"), path, 0)])
    text = read_text_columns(spark, path, Layout(encoding, any(x.multi_line for x in broken.values())))
    cols = []
    for field in schema.fields:
        v = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if is_moment_column(field.name) and kind in ("string", "timestamp_ntz"):
            cols.append(parse_moment(v).alias(field.name))
        elif kind in ("double", "float"):
            cols.append(parse_number(v).cast(field.dataType).alias(field.name))
        elif kind in ("bigint", "int", "smallint", "tinyint"):
            cols.append(F.when(v.rlike(INTEGER_PATTERN), v.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(v.try_cast(field.dataType).alias(field.name))
    return text.select(*cols)
