"""Decoding of the raw message feed.

A feed line's ``value`` is a JSON array of records; a record is a positional array
``[subject, body, class, ...]``.  Lines are parsed once with a declared schema
(``ARRAY<ARRAY<STRING>>``: numbers and nested values are read as their JSON text), and every
record is either accepted or quarantined with the first reason that applies.  Nothing here
stops on bad input: a line that does not parse becomes one ``malformed_line`` reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import fixed_label, is_known_class, normalized_class
from mailsift.operators.labels import utc_date

RECORDS_SCHEMA = "array<array<string>>"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From the last match on: whole strings and other text without digits, then a bare number.
# All repeats are possessive, so long strings need no backtracking.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

MALFORMED_LINE = "malformed_line"
NULL_RECORD = "null_record"
SHORT_RECORD = "short_record"
NULL_BODY = "null_body"
BAD_CLASS = "bad_class"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once: redelivered rows are exact copies, removed by a hash aggregate."""
    return lines.distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``records`` (null when the value is not a JSON array of arrays or nulls).

    Numbers keep the text they were sent with, such as ``1.50`` or ``1e3``.
    """
    # As the one element of an array: text after the value makes a second element or an error.
    whole = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<{RECORDS_SCHEMA}>", STRICT)
    # A surplus bracket would close that array early, and whatever follows it is not read. As the value
    # of a member the same text is invalid; what is invalid only there, the array has found.
    member = F.from_json(F.concat(F.lit('{"v":'), "value", F.lit("}")), f"map<string,{RECORDS_SCHEMA}>", STRICT)
    parsed = lines.withColumn("records", F.when((F.size(whole) == 1) & (F.size(member) == 1), F.get(whole, 0)))
    # The parser rewrites numbers; in quotes they stay as they are.
    quoted = F.from_json(F.regexp_replace("value", F.lit(_BARE_NUMBER), F.lit('$1"$2"')), RECORDS_SCHEMA, STRICT)
    nested = lambda text: text.rlike(r"^[\[{]")
    literal = F.zip_with("records", quoted, lambda record, as_sent: F.zip_with(
        record, as_sent, lambda text, sent: F.when(nested(text), text).otherwise(sent)
    ))
    has_fraction = F.col("value").rlike(r"[0-9][.eE][0-9+-]|-0")
    return parsed.withColumn("records", F.when(has_fraction, literal).otherwise(F.col("records")))


def record_reason(rec: Column) -> Column:
    """Why a parsed record is unusable (null when it is accepted)."""
    return (
        F.when(rec.isNull(), F.lit(NULL_RECORD))
        .when(F.size(rec) < 3, F.lit(SHORT_RECORD))
        .when(F.get(rec, 1).isNull(), F.lit(NULL_BODY))
        .when(~is_known_class(F.get(rec, 2)), F.lit(BAD_CLASS))
    )


def _exploded(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "line_id", "stream", "received_at",
        F.posexplode("records").alias("pos", "rec"),
    ).withColumn("reason", record_reason(F.col("rec")))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """One row per accepted record of parsed lines (see ``decode``)."""
    ex = _exploded(parsed.where(F.col("records").isNotNull())).where(F.col("reason").isNull())
    class_norm = normalized_class(F.get(F.col("rec"), 2))
    return ex.select(
        "line_id",
        F.col("pos").cast("int").alias("pos"),
        "stream",
        "received_at",
        F.get(F.col("rec"), 0).alias("subject"),
        F.get(F.col("rec"), 1).alias("body"),
        class_norm.alias("class"),
        fixed_label(class_norm).alias("label"),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """One row per unusable line or record, with its reason and raw text."""
    malformed = parsed.where(F.col("records").isNull()).select(
        "line_id",
        F.lit(None).cast("int").alias("pos"),
        "stream",
        "received_at",
        F.lit(MALFORMED_LINE).alias("reason"),
        F.col("value").alias("raw"),
    )
    bad = (
        _exploded(parsed.where(F.col("records").isNotNull()))
        .where(F.col("reason").isNotNull())
        .select(
            "line_id",
            F.col("pos").cast("int").alias("pos"),
            "stream",
            "received_at",
            "reason",
            F.coalesce(F.to_json("rec"), F.lit("null")).alias("raw"),
        )
    )
    return malformed.unionByName(bad)


def decode(lines: DataFrame) -> DataFrame:
    """Accepted records of the feed, each line_id counted once.

    Columns: line_id, pos (0-based place in the line), stream, received_at, subject,
    body (exactly as sent), class ('spam' / 'ham'), label (1.0 / 0.0).
    """
    return accepted_records(parse_lines(distinct_lines(lines)))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines and records of the feed: line_id, pos, stream, received_at, reason, raw."""
    return rejected_records(parse_lines(distinct_lines(lines)))


def batch_summary(lines: DataFrame) -> DataFrame:
    """Per (UTC arrival day, stream): rows, distinct lines, redeliveries, records, outcomes.

    Counted per line with array functions (no explode); copies collapse in one hash
    aggregate that also counts them, then a small aggregate per day and stream.
    """
    per_line = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_lines(per_line)
    recs = F.col("records")
    n_records = F.coalesce(F.size(recs), F.lit(0))
    n_accepted = F.coalesce(F.size(F.filter(recs, lambda r: record_reason(r).isNull())), F.lit(0))
    n_rejected = F.when(recs.isNull(), F.lit(1)).otherwise(n_records - n_accepted)
    return (
        parsed.select(
            utc_date(F.col("received_at")).alias("day"),
            "stream",
            "copies",
            n_records.alias("n_records"),
            n_accepted.alias("n_accepted"),
            n_rejected.alias("n_rejected"),
        )
        .groupBy("day", "stream")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
            F.sum("n_records").cast("bigint").alias("records"),
            F.sum("n_accepted").cast("bigint").alias("accepted"),
            F.sum("n_rejected").cast("bigint").alias("rejected"),
        )
    )
