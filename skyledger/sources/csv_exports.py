"""Hourly CSV exports: from text lines to rows in the fact-table layout.

An export is one city's hourly history as CSV text.  The first line is a
header naming ``time`` and unit-bearing measures such as
``temperature_2m (°C)``; the rest are comma-separated values.  Exports are
messy: a header may start with a byte-order mark, lines may end in a
carriage return, columns may come in another order, a measure may be missing
or an unknown one present, and lines may be blank or cut short.

The exports arrive as a lines table ``(file_name, line_no, line)``;
:func:`read_export_files` builds one from CSV files on storage.  Columns bind
by header name, never by position, and every value is cast with ``try_cast``
so one bad field becomes NULL without losing the row.  Each file's header is
turned into a small lookup (field position of every fact column), joined to
the data lines by file name; nothing per file is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import parse_hour_text
from skyledger.operators.joins import join_lookup
from skyledger.schemas import FACT_MEASURES, HEADER_TO_COLUMN, TIME_HEADER
from skyledger.session import cut_lineage

BYTE_ORDER_MARK = "\ufeff"

# Column names (as mapped) that a complete export header has.
EXPECTED_COLUMNS: tuple[str, ...] = tuple(HEADER_TO_COLUMN.values())


def _text(line: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def _header_to_column() -> Column:
    pairs = []
    for header, column in HEADER_TO_COLUMN.items():
        pairs += [F.lit(header), F.lit(column)]
    return F.create_map(*pairs)


def export_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header texts and the column each maps to
    (NULL for an unknown header)."""
    text = F.regexp_replace(_text(F.col("line")), "^" + BYTE_ORDER_MARK, "")
    mapping = _header_to_column()
    return (
        lines.where(F.col("line_no") == 1)
        # A file may repeat its header line.
        .groupBy("file_name")
        .agg(F.min(_fields(text)).alias("header_texts"))
        .withColumn(
            "header_columns",
            F.transform("header_texts", lambda h: F.try_element_at(mapping, h)),
        )
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header (or of unknown position), with their
    fields split out."""
    text = _text(F.col("line"))
    after_header = F.col("line_no").isNull() | (F.col("line_no") > 1)
    return lines.where(after_header & (text != "")).select(
        "file_name", _fields(text).alias("fields")
    )


def _position(column: str) -> Column:
    """0-based field position of ``column`` in the header, -1 when absent."""
    return (F.array_position("header_columns", F.lit(column)) - 1).cast("int")


def _field(column: str) -> Column:
    return F.get(F.col("fields"), F.col(f"pos_{column}"))


def _number(column: str, kind: str) -> Column:
    """A field as a number; only digits, signs, points and blanks may stand in it,
    as casts also take ``1.5d``, ``0x1p3``, ``NaN`` and ``Infinity``."""
    return F.when(_field(column).rlike("^[0-9.+ -]+$"), _field(column)).try_cast(kind)


def _with_city(files: DataFrame, city_sources: DataFrame, how: str) -> DataFrame:
    """Add the ``city`` of each file, looked up by the last part of its name;
    files in different folders may share it."""
    cities = city_sources.select(F.col("file_name").alias("_base_name"), "city")
    base_name = F.element_at(F.split("file_name", "/"), -1)
    return files.join(cities, base_name == F.col("_base_name"), how).drop("_base_name")


def parse_exports(
    lines: DataFrame,
    city_sources: DataFrame,
    max_broadcast_files: int | None = None,
) -> DataFrame:
    """Rows of the fact-table layout parsed from CSV export lines.

    ``city_sources`` maps ``file_name`` to a city code; files without a code
    give no rows.  Every non-empty data line gives one row, repeats included.
    Evapotranspiration and unknown headers are dropped; a value that is
    empty, missing from a short line or from the header, or not of the
    column's type (integers take whole numbers only) is NULL."""
    headers = export_headers(lines)
    # One row per file, used for the size check and the join: stored once so
    # the lines are scanned for headers once.
    lookup = cut_lineage(
        _with_city(headers, city_sources, "inner").select(
            "file_name",
            "city",
            _position("time").alias("pos_time"),
            *[_position(c).alias(f"pos_{c}") for c, _ in FACT_MEASURES],
        )
    )
    kwargs = {} if max_broadcast_files is None else {"max_broadcast_rows": max_broadcast_files}
    joined = join_lookup(data_lines(lines), lookup, ["file_name"], **kwargs)
    return joined.select(
        parse_hour_text(_field("time")).alias("time"),
        *[_number(c, kind).alias(c) for c, kind in FACT_MEASURES],
        "city",
    )


def audit_exports(lines: DataFrame, city_sources: DataFrame) -> DataFrame:
    """One row per export file: its city (NULL if unmapped), data lines, the
    expected columns its header lacks, the header texts nobody expects, and
    how many data lines have fewer or more fields than the header.  A file
    without a header line lacks every expected column.

    Lines are first counted per file and field count (a map-side partial
    aggregation), so only a handful of rows per file meet the header lookup."""
    headers = export_headers(lines).select(
        "file_name",
        F.size("header_texts").alias("header_fields"),
        F.array_sort(
            F.array_except(
                F.array(*[F.lit(c) for c in EXPECTED_COLUMNS]),
                F.filter("header_columns", lambda c: c.isNotNull()),
            )
        ).alias("missing_columns"),
        F.array_sort(
            F.transform(
                F.filter(
                    F.arrays_zip("header_texts", "header_columns"),
                    lambda p: p["header_columns"].isNull(),
                ),
                lambda p: p["header_texts"],
            )
        ).alias("extra_columns"),
    )
    headers = cut_lineage(headers)
    shapes = (
        data_lines(lines)
        .groupBy("file_name", F.size("fields").alias("fields"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    counted = (
        shapes.join(headers.select("file_name", "header_fields"), "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("data_lines"),
            F.sum(F.when(F.col("fields") < F.col("header_fields"), F.col("lines"))).alias(
                "short_lines"
            ),
            F.sum(F.when(F.col("fields") > F.col("header_fields"), F.col("lines"))).alias(
                "long_lines"
            ),
        )
    )
    zero = F.lit(0).cast("bigint")
    no_header_missing = F.array_sort(F.array(*[F.lit(c) for c in EXPECTED_COLUMNS]))
    # Every file seen, with a header line or with data lines only.
    return (
        _with_city(headers.join(counted, "file_name", "full"), city_sources, "left")
        .select(
            "file_name",
            "city",
            F.coalesce("data_lines", zero).alias("data_lines"),
            F.coalesce("missing_columns", no_header_missing).alias("missing_columns"),
            F.coalesce("extra_columns", F.array().cast("array<string>")).alias("extra_columns"),
            F.coalesce("short_lines", zero).alias("short_lines"),
            F.coalesce("long_lines", zero).alias("long_lines"),
        )
    )


def _is_header_text(line: Column) -> Column:
    """True for a header line: its first field is ``time``, or it names a
    unit-bearing column such as ``temperature_2m (°C)``."""
    text = F.regexp_replace(_text(line), "^" + BYTE_ORDER_MARK, "")
    return (F.split(text, ",", 2).getItem(0) == F.lit(TIME_HEADER)) | text.contains(" (")


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV export files from storage into the lines layout
    ``(file_name, line_no, line)``.

    Files are read line by line in splits, so a large export is spread over
    many tasks.  A split read does not know line positions: header lines
    (recognised by their text) get ``line_no`` 1, every other line NULL,
    which the parser and the audit treat as a data line."""
    lines = spark.read.text(paths).select(
        # The folder tells files of equal names apart.  Spark gives paths with
        # percent signs for blanks and the like; a plus sign is itself.
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("value").alias("line"),
    )
    header = F.when(_is_header_text(F.col("line")), F.lit(1).cast("bigint"))
    return lines.select("file_name", header.alias("line_no"), "line")


__all__ = [
    "EXPECTED_COLUMNS",
    "TIME_HEADER",
    "audit_exports",
    "data_lines",
    "export_headers",
    "parse_exports",
    "read_export_files",
]
