"""Landed feed files: validation and loading of sales CSV and customer JSON files.

Sales files are daily CSVs with a header, ``"`` quoting and doubled quotes.
They are read line by line with every field as a string (so large files are
split and blank lines count) and validated with the same casts the load
uses: a file is accepted only if its header is the declared one and every
data line has 11 fields that parse as their declared types.  Customer files
are single JSON arrays of flat objects, read one document per file.

A file is accepted or rejected whole; rejected file names are reported.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.operators.clean import as_datetime, ts_literal
from salesmart.session import hadoop_files, local_path

SALES_COLUMNS = schemas.column_names(schemas.SALES_FEED)
SALES_HEADER = ",".join(SALES_COLUMNS)
_CORRUPT = "_corrupt_line"
_BLOCK = "_block_start"  # where the part of the file begins that a task reads
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


@dataclass
class LoadResult:
    """Rows to load and the names of rejected files (``file_name``)."""

    rows: DataFrame
    rejected: DataFrame


def _rel(path_col: Column, root: str) -> Column:
    """A file's path below ``root``, '/'-separated (its landing file name)."""
    prefix = local_path(root).rstrip("/") + "/"
    if prefix.startswith("file:"):
        prefix = prefix[len("file:"):]
    path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))  # Spark reports it URL-encoded
    pos = F.instr(path_col, F.lit(prefix))
    return F.when(pos > 0, F.substring_index(path_col, prefix, -1)).otherwise(path_col)


# -- sales CSV ------------------------------------------------------------------------

LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_COLUMNS] + [T.StructField(_CORRUPT, T.StringType())]
)
FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
LINE_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def sales_lines(df: DataFrame, root: str) -> DataFrame:
    """``file_name``, the start of the file's block and the string fields of every text line in ``value``."""
    fields = F.from_csv("value", LINE_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " "), LINE_OPTIONS)
    parsed = df.select(_rel(F.col("_metadata.file_path"), root).alias("file_name"), F.col("_metadata.file_block_start").alias(_BLOCK), "value", fields.alias("f"))
    # a blank line has no fields, which the parser does not report
    corrupt = F.when(F.trim("value") == "", F.col("value")).otherwise(F.col(f"f.{_CORRUPT}"))
    return parsed.select("file_name", _BLOCK, *[F.col(f"f.{c}").alias(c) for c in SALES_COLUMNS], corrupt.alias(_CORRUPT))


def read_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the CSV files below ``root`` as 11 string fields.

    Columns: ``file_name``, ``_block_start``, the 11 feed columns as strings, ``_corrupt_line``
    (the raw line when its field count is not 11).  Values are kept verbatim:
    no trimming, and an empty field is NULL.
    """
    return sales_lines(spark.read.options(**FILE_OPTIONS).text(root), root)


def _fits(value: Column, type_name: str) -> Column:
    """True when a string is NULL or parses as ``type_name``."""
    if type_name.startswith("decimal"):
        # Spark's own CSV decimal parser drops commas ("1,5" -> 15); reject them.
        ok = value.try_cast(type_name).isNotNull() & ~value.contains(",")
    else:
        ok = value.try_cast(type_name).isNotNull()
    return value.isNull() | ok


def sales_line_checks(lines: DataFrame) -> DataFrame:
    """Adds ``is_header`` and ``bad`` flags to each line of ``read_sales_lines``."""
    is_header = F.col(_CORRUPT).isNull()
    for c in SALES_COLUMNS:
        is_header = is_header & (F.col(c) == F.lit(c))
    fits = F.col(_CORRUPT).isNull()
    for f in schemas.SALES_FEED.fields:
        if not isinstance(f.dataType, T.StringType):
            fits = fits & _fits(F.col(f.name), f.dataType.simpleString())
    return lines.withColumns({"is_header": F.coalesce(is_header, F.lit(False)), "bad": ~F.coalesce(fits, F.lit(False))})


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Per file: ``file_name, data_lines, bad_lines, accepted``.

    The header is the file's first line, equal to the declared column names;
    without it every data line counts as bad, and a second copy of it counts as a
    bad line.  One aggregate per file, computed with map-side partial counts.
    ``lines`` must come from the reader directly, as rows are in file order there.
    """
    checked = sales_line_checks(lines).withColumn("_line", F.monotonically_increasing_id())
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_header").alias("headers"),
        F.min_by("is_header", F.struct(_BLOCK, "_line")).alias("begins"),
        F.count_if(F.col("bad") & ~F.col("is_header")).alias("bad_data"),
    )
    data_lines = (F.col("lines") - 1).cast("bigint")
    bad = F.when(~F.col("begins"), data_lines).otherwise(F.col("headers") - 1 + F.col("bad_data")).cast("bigint")
    return per_file.select(
        "file_name", data_lines.alias("data_lines"), bad.alias("bad_lines"), (bad == 0).alias("accepted")
    )


def validate_sales_files(spark: SparkSession, root: str) -> DataFrame:
    return validate_sales_lines(read_sales_lines(spark, root))


def accepted_sales_lines(lines: DataFrame) -> DataFrame:
    """Data lines of accepted files, typed, in file column order, with ``file_name``.

    Rejected files are few, so the planner can broadcast their names and no line is
    shuffled; the input is scanned once for validation and once here.
    """
    rejected = validate_sales_lines(lines).filter("NOT accepted").select("file_name")
    data = sales_line_checks(lines).filter(~F.col("is_header"))
    kept = data.join(rejected, "file_name", "left_anti")
    return kept.select("file_name", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SALES_FEED.fields])


def as_raw_sales(feed: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Feed rows in raw-table column order with ``created_at = now``."""
    raw_cols = [c for c in schemas.column_names(schemas.RAW_SALES) if c != "created_at"]
    return feed.select(*raw_cols, ts_literal(as_datetime(now)).alias("created_at"))


def load_sales_lines(lines: DataFrame, now: dt.datetime | str) -> LoadResult:
    validation = validate_sales_lines(lines)
    rows = as_raw_sales(accepted_sales_lines(lines), now)
    return LoadResult(rows, validation.filter(~F.col("accepted")).select("file_name"))


def load_sales_files(spark: SparkSession, root: str, now: dt.datetime | str) -> LoadResult:
    """Accepted files' data lines as raw sales rows with ``created_at = now``."""
    return load_sales_lines(read_sales_lines(spark, root), now)


def read_accepted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sales lines typed and in file column order, with their ``file_name``."""
    return accepted_sales_lines(read_sales_lines(spark, root))


# -- customer JSON --------------------------------------------------------------------

# The document as a field of an object with another field behind it: the parser gets to
# that one only if nothing else follows the array.
_WRAPPED = "document array<map<string,string>>, ended boolean"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CUSTOMER_STRINGS = T.ArrayType(
    T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.CUSTOMER_FEED.fields])
)


def read_json_documents(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per file below ``root``: ``file_name, content`` (the whole document)."""
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    docs = df.select(_rel(F.col("_metadata.file_path"), root).alias("file_name"), F.col("value").alias("content"))
    return docs.unionByName(spark.createDataFrame([(name, "") for name in _empty_files(spark, root, glob)], docs.schema))


def _empty_files(spark: SparkSession, root: str, glob: str) -> list[str]:
    """Names of the files without content below ``root``, which Spark's readers leave out."""
    fs, at = hadoop_files(spark, root)
    top, found = fs.getFileStatus(at).getPath().toUri().getPath().rstrip("/") + "/", []
    files = fs.listFiles(at, True)
    while files.hasNext():
        file = files.next()
        if not file.getLen() and fnmatch(file.getPath().getName(), glob):
            found.append(file.getPath().toUri().getPath().removeprefix(top))
    return found


def _bad_date(d: Column) -> Column:
    return d.isNotNull() & ~(d.rlike(_ISO_DATE) & d.try_cast("date").isNotNull())


def _checked(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``check_customer_documents``."""
    wrapped = F.from_json(F.concat(F.lit('{"document": '), "content", F.lit(', "ended": true}')), _WRAPPED, _STRICT)
    objects = wrapped["document"]
    # content that closes the array and goes on with fields of its own adds keys
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"document": '), "content", F.lit(', "ended": true}')))) == 2
    valid = F.coalesce(wrapped["ended"] & alone, F.lit(False)) & objects.isNotNull() & ~F.exists(objects, lambda o: o.isNull())
    parsed = F.from_json("content", _CUSTOMER_STRINGS)
    bad_dates = F.aggregate(
        parsed, F.lit(0).cast("bigint"),
        lambda acc, o: acc + F.when(_bad_date(o["registration_date"]), 1).otherwise(0).cast("bigint"),
    )
    out = docs.select(
        "file_name",
        "content",
        F.coalesce(valid, F.lit(False)).alias("valid_json"),
        F.when(valid, F.size(objects).cast("bigint")).alias("records"),
        F.when(valid, bad_dates).alias("bad_dates"),
    )
    return out.withColumn("accepted", F.col("valid_json") & (F.col("bad_dates") == 0))


def check_customer_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``file_name, valid_json, records, bad_dates, accepted``.

    Valid means one JSON array whose elements are all objects, with nothing
    before or after it.
    """
    return _checked(docs).drop("content")


def validate_customer_files(spark: SparkSession, root: str) -> DataFrame:
    return check_customer_documents(read_json_documents(spark, root))


def customer_rows(docs: DataFrame) -> DataFrame:
    """Every element of every accepted document, typed, with its ``file_name``."""
    elems = _checked(docs).filter("accepted").select(
        "file_name", F.explode(F.from_json("content", _CUSTOMER_STRINGS)).alias("o")
    )
    cols = [
        F.col(f"o.{f.name}").cast(f.dataType).alias(f.name) if f.name == "registration_date"
        else F.col(f"o.{f.name}").alias(f.name)
        for f in schemas.CUSTOMER_FEED.fields
    ]
    return elems.select("file_name", *cols)


def load_customer_files(spark: SparkSession, root: str, now: dt.datetime | str) -> LoadResult:
    """Elements of accepted customer files, as raw customer rows with ``created_at = now``."""
    docs = read_json_documents(spark, root)
    checked = check_customer_documents(docs)
    rows = customer_rows(docs).drop("file_name").withColumn("created_at", ts_literal(as_datetime(now)))
    return LoadResult(rows, checked.filter(~F.col("accepted")).select("file_name"))
