"""Column expressions: id checks, strict event-time parsing, hashing and salting.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event-time text accepted by the loaders: date, a space, time, and an
# optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# Hash sampling draws a 32-bit number from the first eight hex digits of an
# MD5 digest; a row is kept when that number is below fraction * 2^32.
HASH_SPACE = 4294967296


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when the id is neither null nor empty text."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def is_clean_edge(src: str | Column = "src", dst: str | Column = "dst") -> Column:
    """An edge row is usable when both ends are present and differ."""
    s, d = _col(src), _col(dst)
    return is_present(s) & is_present(d) & (s != d)


def valid_event_time_text(c: str | Column) -> Column:
    """True when the text has the shape ``yyyy-MM-dd HH:mm:ss[.f]`` and names a real instant."""
    return parse_event_time(c).isNotNull()


def parse_event_time(c: str | Column) -> Column:
    """Parse event-time text as a UTC instant; anything else becomes null.

    The shape is checked with a regular expression first; the text, marked
    as UTC with a ``Z`` suffix, then goes through Spark's string-to-timestamp
    cast, which rejects impossible dates such as February 30th (``try_cast``
    turns them into null) and is much cheaper than a pattern formatter.  The
    result does not depend on the session time zone; fractions beyond
    microseconds are truncated.
    """
    text = _col(c)
    parsed = F.concat(text, F.lit("Z")).try_cast(T.TimestampType())
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def calendar_day(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Calendar date of a time column.

    Instants (``timestamp``) give their UTC date, independent of the session
    time zone; wall-clock values (``timestamp_ntz`` and ``date``) give their
    own date.
    """
    col = _col(c)
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.to_date(col)
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / micros_per_day).cast("int"))


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible 32-bit number per row from the seed and the given values.

    The same inputs give the same number on any partitioning and in any
    engine that has MD5, which makes the samples below checkable.  Each value
    follows its length (-1 for null), so different rows never read alike.
    """
    texts = [_col(c).cast("string") for c in cols]
    parts = [part for t in texts for part in (F.coalesce(F.length(t), F.lit(-1)).cast("string"), t)]
    key = F.concat_ws("|", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def hash_keep(fraction: float, seed: int, *cols: str | Column) -> Column:
    """Keep a row with probability ``fraction``, decided by its values and the seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return unit_hash(seed, *cols) < F.lit(fraction * HASH_SPACE)


def salt_bucket(buckets: int | Column, *cols: str | Column) -> Column:
    """Bucket in ``[0, buckets)`` from a 64-bit hash of the given values."""
    b = F.lit(buckets) if isinstance(buckets, int) else buckets
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), b.cast("bigint")).cast("int")
