"""Access-log operators: decode, parse the combined format, read the request time,
and derive the per-request web features.

Every step before de-duplication is a narrow projection, so decoding and parsing run
in one code-generated stage next to the scan. Lines delivered twice are removed with a
single shuffle on ``line_id``, placed after the projection so only the needed columns
travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracehound.functions.text import NON_BLANK, decode_line, line_encoding
from tracehound.operators.skew import join_per_key
from tracehound.session import reliable_checkpoint

# Combined log format, anchored at the first character:
#   ip ident user [time] "METHOD url PROTOCOL" status size "referer" "agent"
# Lazy groups for time, referer and agent; anything after the agent is ignored.
COMBINED_LOG_PATTERN = (
    f'(?s)^({NON_BLANK}+) {NON_BLANK}+ {NON_BLANK}+ \\[(.+?)\\] '
    f'"({NON_BLANK}+) ({NON_BLANK}+) {NON_BLANK}+" ([0-9]{{3}}) ({NON_BLANK}+) '
    f'"(.*?)" "(.*?)"'
)
# Field order produced by the single-pass split below.
_FIELDS = ["ip", "time_text", "method", "url", "status_text", "size_text", "user_agent"]
_GROUPS = [1, 2, 3, 4, 5, 6, 8]

# Request time: dd/Mon/yyyy:HH:mm:ss with a +hhmm or +hh:mm offset.
LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2}$"

REQUEST_COLUMNS = ["line_id", "file_id", "line_no", "ip", "time_text", "method", "url",
                   "status", "size", "user_agent"]
TIMED_COLUMNS = ["line_id", "file_id", "line_no", "ip", "ts", "method", "url",
                 "status", "size", "user_agent"]


def computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that later filters and projections may use many times, evaluated once.

    The optimizer substitutes a projected expression into every filter that reads it, so
    an expensive expression (decoding, the format regex) would run again for each use.
    Columns produced by a generator cannot be substituted, so the expressions are emitted
    through ``inline`` of a one-element array.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``line`` (decoded text) and ``encoding`` to rows carrying ``raw`` bytes."""
    return computed_once(lines, line=decode_line(F.col("raw")), encoding=line_encoding(F.col("raw")))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Copies of a line are identical rows, so de-duplicating on every projected column is
    the same as on ``line_id``; it keeps a hash aggregate with map-side combining, where
    picking one copy per key would need a sort-based aggregate.
    """
    return df.distinct()


def _split_fields(line: Column) -> Column:
    """Run the format regex once; a matching line gives its 7 fields, any other line an
    array of another size.

    Lines never hold a line feed, so LF separates the captured groups of a single
    replace; a value that does contain one takes the slower one-regex-per-field path.
    """
    replacement = "\n".join(f"${g}" for g in _GROUPS)
    fast = F.split(F.regexp_replace(line, COMBINED_LOG_PATTERN + ".*$", replacement), "\n")
    slow = F.when(line.rlike(COMBINED_LOG_PATTERN),
                  F.array(*[F.regexp_extract(line, COMBINED_LOG_PATTERN, g) for g in _GROUPS]))
    slow = F.coalesce(slow, F.array().cast("array<string>"))
    return F.when(F.instr(line, "\n") == 0, fast).otherwise(slow)


def parse_fields(decoded: DataFrame) -> DataFrame:
    """Add ``matched`` and the request fields (NULL when unmatched) to decoded lines."""
    df = computed_once(decoded, _parts=_split_fields(F.col("line")))
    matched = F.size("_parts") == len(_GROUPS)
    fields = {name: F.when(matched, F.col("_parts").getItem(i)) for i, name in enumerate(_FIELDS)}
    size_text = fields.pop("size_text")
    status_text = fields.pop("status_text")
    return (df.withColumn("matched", matched)
              .withColumns(fields)
              .withColumn("status", status_text.cast("int"))
              .withColumn("size", F.coalesce(F.when(size_text.rlike("^[0-9]+$"), size_text.try_cast("bigint")),
                                             F.lit(0).cast("bigint")))
              .drop("_parts"))


def log_time(time_text: Column) -> Column:
    """Request time text with its offset to a UTC instant; NULL when it cannot be read.

    The text carries its own offset, so the result does not depend on the session time zone.
    """
    shaped = time_text.rlike(LOG_TIME_SHAPE)
    parsed = F.coalesce(F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
                        F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss XXX")))
    return F.when(shaped, parsed)


def parsed_lines(access_lines: DataFrame) -> DataFrame:
    """Every delivered row, decoded and parsed, with ``matched`` and ``ts`` (NULL if untimed).

    Narrow: no shuffle, duplicates still present.
    """
    df = parse_fields(decode_lines(access_lines))
    return computed_once(df, ts=log_time(F.col("time_text")))


def requests(access_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Requests with a valid time, one per ``line_id`` (the parse_log_time rows)."""
    cols = columns or TIMED_COLUMNS
    timed = parsed_lines(access_lines).where(F.col("matched") & F.col("ts").isNotNull())
    return distinct_lines(timed.select(*cols))


def matched_requests(access_lines: DataFrame) -> DataFrame:
    """Lines that match the format, one per ``line_id`` (the parse_access_log rows)."""
    parsed = parsed_lines(access_lines).where(F.col("matched"))
    return distinct_lines(parsed.select(*REQUEST_COLUMNS))


def error_flag(status: Column) -> Column:
    """1 for a failing request (status >= 400), else 0."""
    return F.when(status >= 400, F.lit(1)).otherwise(F.lit(0))


def requests_per_ip(reqs: DataFrame) -> DataFrame:
    """Per ip text: request count and failing-request count. Partial aggregation runs
    before the shuffle, so a hot address costs one row per task."""
    return reqs.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(error_flag(F.col("status"))).cast("bigint").alias("failing"))


def web_features(reqs: DataFrame) -> DataFrame:
    """Add ``ip_count`` (requests of the same ip text) and ``error_flag`` to each request.

    Counts are aggregated per ip (partial aggregation first) and joined back, with the
    few hot addresses joined by broadcast (:func:`tracehound.operators.skew.join_per_key`);
    a window partitioned by ip would put a hot address's rows in one task.
    """
    counts = reliable_checkpoint(reqs.groupBy("ip").agg(F.count(F.lit(1)).alias("ip_count")))
    return (join_per_key(reqs, counts, "ip", "ip_count")
                .withColumn("error_flag", error_flag(F.col("status"))))
