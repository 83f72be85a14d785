"""Repairing raw honeypot capture lines into a typed packet table.

Capture files are unquoted CSV.  A place name that itself contains a comma
(``Name, A.B.``) splits a row into 16 fields instead of 15; the repair joins
fields 11 and 12 again, without a separator.  Rows of any other width, or
with an unreadable time, go to a quarantine table instead of being shifted
silently, which is what a CSV reader would do with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Column names of a capture file, in file order (its header line).
PACKET_COLUMNS = [
    "datetime", "host", "src", "proto", "type", "spt", "dpt", "srcstr",
    "cc", "country", "locale", "localeabbr", "postalcode", "latitude", "longitude",
]
HEADER = ",".join(PACKET_COLUMNS)
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _fields(parts: Column) -> Column:
    n = F.size(parts)
    glued = F.concat(
        F.slice(parts, 1, 10),
        F.array(F.concat(parts.getItem(10), parts.getItem(11))),
        F.slice(parts, 13, 4),
    )
    return F.when(n == 15, parts).when(n == 16, glued)


def _parse_time(text: Column) -> Column:
    """Exactly ``YYYY-MM-DD HH:MM:SS`` and a real date and time, else NULL."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def tag_capture_lines(lines: DataFrame) -> DataFrame:
    """Parse every capture line once into one table with an ``accepted`` flag.

    Accepted rows carry the packet columns; quarantined rows carry the text
    and field count.  Header lines and empty lines are dropped.
    """
    body = lines.where((F.col("line") != F.lit(HEADER)) & (F.col("line") != F.lit("")))
    split = body.select("line_id", "capture_file", "line", F.split("line", ",", -1).alias("_parts"))
    staged = split.select(
        "line_id",
        "capture_file",
        "line",
        F.size("_parts").alias("n_fields"),
        _fields(F.col("_parts")).alias("_f"),
    ).withColumn("_ts", _parse_time(F.col("_f").getItem(0)))
    ok = F.col("_f").isNotNull() & F.col("_ts").isNotNull()
    cols = [F.nullif(F.col("_f").getItem(i), F.lit("")).alias(c) for i, c in enumerate(PACKET_COLUMNS) if i > 0]
    tagged = staged.select(
        "line_id", "capture_file", ok.alias("accepted"), F.col("_ts").alias("datetime"), *cols,
        F.col("line").alias("text"), "n_fields",
    )
    return tagged.withColumns(
        {
            "cc_locale": F.concat(F.col("cc"), F.lit("_"), F.col("localeabbr")),
            "srcstr_proto": F.concat(F.col("srcstr"), F.lit(" "), F.col("proto")),
        }
    )


PACKET_TABLE_COLUMNS = ["line_id", "capture_file", "datetime", *PACKET_COLUMNS[1:], "cc_locale", "srcstr_proto"]
QUARANTINE_COLUMNS = ["line_id", "capture_file", "text", "n_fields"]


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(packets, quarantine) from the output of :func:`tag_capture_lines`."""
    # A written table reads its partition column back as text, hence the cast.
    accepted = F.col("accepted").cast("boolean")
    packets = tagged.where(accepted).select(*PACKET_TABLE_COLUMNS)
    quarantine = tagged.where(~accepted).select(*QUARANTINE_COLUMNS)
    return packets, quarantine


def parse_capture_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_id, capture_file, line)`` rows into (packets, quarantine).

    Header lines and empty lines are dropped.  Packets have the header's
    columns (empty text as NULL, nothing trimmed), ``datetime`` as a
    timestamp, plus ``cc_locale`` and ``srcstr_proto``.  Quarantine rows keep
    ``line_id``, ``capture_file``, the text and its field count.  Both outputs
    are narrow projections of one scan and need no shuffle.
    """
    return split_tagged(tag_capture_lines(lines))
