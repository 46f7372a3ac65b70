"""Parse and validate the raw daily export files.

``export_lines`` holds every physical line of every export file.  A file's
line 1 is its header: it names the columns, and files may order them
differently.  Data lines are comma-separated; a field holding a comma or a
double quote is double-quoted, inner quotes doubled.  Everything here is
built from JVM-side expressions:

* one left-to-right regex scan that extracts the fields (linear in the
  line length), then a ``transform`` that unquotes each field;
* the header of each file is reduced to one row of column positions (one
  row per file) and joined to its lines, so a column is found by position;
* values are typed with ``try_cast`` / ``try_to_date`` and each line gets the
  first failing check as its rejection reason.

A line is accepted when it has the header's field count, a readable
fixture_id and tracking_date, and every other integer field is empty or an
integer.  Rejected lines go to the quarantine with their reason; header and
blank lines are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturelens.schema import (EXPORT_RENAMES, EXPORT_TARGET_COLUMNS,
                                IMPORT_ENGINE_VERSION, SNAPSHOT_COLUMNS,
                                SNAPSHOT_TYPES)

# A field separator is a comma followed by an even number of double quotes
# up to the end of the line (a comma outside any quoted part).  On a line
# with an even number of quotes these are exactly the commas a left-to-right
# scan meets outside quoted segments, so each field is a run of quoted
# segments and characters other than comma and quote.  FIELDS matches one
# field at a time from where the previous one ended (\G), starting at the
# line start or just after a comma and consuming the comma that ends it;
# every quantifier is possessive, so a line is scanned once.
FIELD = r'(?:"[^"]*+"|[^,"]++)*+'
FIELDS = r'\G(?:^|(?<=,))(' + FIELD + r')(?:,|\z)'

# Rejection reasons, in the order the checks apply.
FIELD_COUNT, MISSING_KEY, BAD_KEY, BAD_NUMBER = (
    "field_count", "missing_key", "bad_key", "bad_number")

# Export header name of each tracker column the files carry.
TARGET_TO_EXPORT = {c: c for c in EXPORT_TARGET_COLUMNS}
TARGET_TO_EXPORT.update({target: name for name, target in EXPORT_RENAMES.items()})

INTEGER_COLUMNS = [c for c in EXPORT_TARGET_COLUMNS
                   if isinstance(SNAPSHOT_TYPES[c], T.IntegerType)]

# Output columns of the import: the line id, then the tracker columns without
# the surrogate id; the overall confidence stands where the files have it.
IMPORT_COLUMNS = ["line_id"] + [c for c in SNAPSHOT_COLUMNS if c not in ("id", "confidence")]
IMPORT_COLUMNS.insert(IMPORT_COLUMNS.index("league_ranking_pct") + 1, "confidence")

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def scan_fields(line: Column) -> Column:
    """Fields of a CSV line as written (quoted fields keep their quotes).

    A line with an odd number of quotes (a truncated quoted field) is scanned
    with one extra quote in front, which gives every comma the parity of
    quotes after it that the separator rule asks for; that quote is then
    removed from the first field again.
    """
    text = strip_line_end(line)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    odd = (quotes % 2) == 1
    scanned = F.regexp_extract_all(F.when(odd, F.concat(F.lit('"'), text)).otherwise(text),
                                   F.lit(FIELDS), 1)
    return F.when(odd, F.transform(scanned, lambda f, i: F.when(
        i == 0, F.substring(f, 2, F.length(f))).otherwise(f))).otherwise(scanned)


def unquote(field: Column) -> Column:
    """A quoted field without its quotes, inner doubled quotes made single."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split outside quotes, then unquote each field."""
    return F.transform(scan_fields(line), unquote)


def parse_export_date(text: Column) -> Column:
    """Calendar day written in a JavaScript date string or an ISO date.

    'Sat May 23 2026 00:00:00 GMT+0100 (British Summer Time)' -> 2026-05-23;
    '2026-05-23' -> 2026-05-23; anything else -> null.
    """
    js = r"^\s*[A-Za-z]{3},?\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{4})(?![0-9])"
    month_day_year = F.concat_ws(" ", F.regexp_extract(text, js, 1),
                                 F.regexp_extract(text, js, 2),
                                 F.regexp_extract(text, js, 3))
    iso = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"
    return (F.when(text.rlike(js), F.try_to_date(month_day_year, "MMM d yyyy"))
            .when(text.rlike(iso), F.try_to_date(F.regexp_extract(text, iso, 1),
                                                 "yyyy-MM-dd")))


def parse_percent(text: Column) -> Column:
    """'72.50%' or '72.50' -> 72.50 as decimal(5,2); unparsable -> null."""
    return F.trim(F.regexp_replace(text, "%", "")).try_cast(T.DecimalType(5, 2))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header field count and each column's position."""
    header = F.transform(split_fields(F.col("line")), lambda f: F.trim(f))
    positions = [F.array_position(F.col("_header"), name).cast("int").alias(f"_pos_{c}")
                 for c, name in TARGET_TO_EXPORT.items()]
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", header.alias("_header"))
            .select("file_name", F.size("_header").alias("_header_fields"), *positions))


def utc_day(ts: Column) -> Column:
    """yyyyMMdd of the UTC calendar day of a timestamp, in any session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyyMMdd")


def integer_value(text: Column, dtype: str = "int") -> Column:
    """The integer a field holds (blanks around it allowed), else null."""
    return F.when(F.trim(text).rlike(INTEGER_TEXT), F.trim(text).try_cast(dtype))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line, typed, with ``reject_reason`` (null = accepted).

    The header table has one row per file, so the join to it is planned as a
    broadcast by adaptive execution whenever the measured side is small.
    The work runs as three narrow projections: the field texts of each
    column (unquoted, empty = null), then their typed values, then the checks
    and the output.  Each step reads the previous step's columns, so no
    expression is repeated inside another and every step stays small enough
    for whole-stage code generation.
    """
    data = (lines.filter((F.col("line_no") > 1)
                         & (F.trim(strip_line_end(F.col("line"))) != ""))
            .withColumn("_fields", scan_fields(F.col("line"))))
    joined = data.join(file_headers(lines), "file_name", "left")
    passed = ["line_id", "file_name", "line_no", "received_at"]

    def text(column: str) -> Column:
        value = unquote(F.get(F.col("_fields"), F.col(f"_pos_{column}") - 1))
        return F.when(value != "", value)

    texts = joined.select(
        *passed,
        F.coalesce(F.size("_fields") != F.col("_header_fields"), F.lit(True))
        .alias("_bad_count"),
        *[text(c).alias(f"_t_{c}") for c in EXPORT_TARGET_COLUMNS])

    def typed_value(c: str) -> Column:
        dtype, v = SNAPSHOT_TYPES[c], F.col(f"_t_{c}")
        if c == "fixture_id":
            return integer_value(v, "bigint")
        if c == "league_ranking_pct":
            return parse_percent(v)
        if isinstance(dtype, T.DateType):
            return parse_export_date(v)
        if isinstance(dtype, T.IntegerType):
            return integer_value(v)
        return v

    typed = texts.select(
        *passed, "_bad_count",
        *[F.col(f"_t_{c}") for c in EXPORT_TARGET_COLUMNS],
        *[typed_value(c).alias(c) for c in EXPORT_TARGET_COLUMNS])

    def unreadable(c: str) -> Column:
        return F.col(f"_t_{c}").isNotNull() & F.col(c).isNull()

    any_bad_number = unreadable(INTEGER_COLUMNS[0])
    for c in INTEGER_COLUMNS[1:]:
        any_bad_number = any_bad_number | unreadable(c)
    reason = (F.when(F.col("_bad_count"), FIELD_COUNT)
              .when(F.col("_t_fixture_id").isNull() | F.col("_t_tracking_date").isNull(),
                    MISSING_KEY)
              .when(F.col("fixture_id").isNull() | F.col("tracking_date").isNull(), BAD_KEY)
              .when(any_bad_number, BAD_NUMBER))
    audit = {
        "prediction_engine_version": F.lit(IMPORT_ENGINE_VERSION),
        "import_batch_id": utc_day(F.col("received_at")),
        "source_file_name": F.regexp_extract(F.col("file_name"), r"[^/]*$", 0),
        "imported_at": F.col("received_at"),
    }
    return typed.select(*passed, *EXPORT_TARGET_COLUMNS,
                        *[expr.alias(name) for name, expr in audit.items()],
                        reason.alias("reject_reason"))


# Status folders of a stored classification: accepted rows and quarantine.
ACCEPTED, REJECTED = "accepted", "rejected"


def write_classified(classified: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store classified lines in two folders, ``status=accepted`` and
    ``status=rejected`` (the quarantine), in one write.

    Readers filtering on ``status`` then open only their half.  Returns the
    stored lines, also when there are none.
    """
    status = F.when(F.col("reject_reason").isNull(), ACCEPTED).otherwise(REJECTED)
    kept = classified.withColumn("status", status)
    kept.write.mode(mode).partitionBy("status").parquet(path)
    return classified.sparkSession.read.schema(kept.schema).parquet(path)


def _only(classified: DataFrame, status: str) -> DataFrame:
    if "status" in classified.columns:
        return classified.filter(F.col("status") == status)
    return classified


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed snapshot rows (without the surrogate id)."""
    return (_only(classified, ACCEPTED).filter(F.col("reject_reason").isNull())
            .select(*IMPORT_COLUMNS))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first failing check."""
    return (_only(classified, REJECTED).filter(F.col("reject_reason").isNotNull())
            .select("line_id", "file_name", "line_no",
                    F.col("reject_reason").alias("reason")))
