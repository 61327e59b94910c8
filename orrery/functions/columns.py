"""Column expressions shared by the jobs.

All of these are plain ``pyspark.sql.functions`` compositions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 2**60: the hash draw keeps 60 bits (15 hex digits of an MD5) so that it fits a BIGINT.
HASH_RANGE = float(1 << 60)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that "missing" has one representation."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def epoch_bucket(ts, seconds: int) -> Column:
    """Start instant of the tumbling bucket of ``seconds`` that holds ``ts``,
    aligned to the UTC epoch."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(F.floor(secs / seconds) * seconds)


def valid_epoch(seconds) -> Column:
    """Epoch seconds as a whole number, null outside the years 2 to 9998.

    Providers sometimes send milliseconds, or junk; no calendar holds such times.
    """
    whole = F.floor(col(seconds))
    return F.when((whole >= -62104060800) & (whole < 253370764800), whole).try_cast("bigint")


def epoch_to_instant(seconds) -> Column:
    """The instant of an epoch second, null if it is out of range."""
    return F.timestamp_seconds(valid_epoch(seconds))


def epoch_to_utc_ntz(seconds) -> Column:
    """Epoch seconds as a zone-less timestamp holding UTC wall time; null if out of range.

    Built by adding seconds to the epoch as TIMESTAMP_NTZ so that the session
    time zone never enters the calculation.
    """
    return F.timestamp_add("SECOND", valid_epoch(seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def known_zone(zone) -> Column:
    """``zone`` if it names a time zone, else null."""
    zone = col(zone)
    parses = F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()
    return F.when(zone.rlike(r"^\S+$") & parses, zone)


def epoch_to_local(seconds, zone) -> Column:
    """Epoch seconds as wall-clock time (TIMESTAMP_NTZ) in the zone named by ``zone``;
    null if there is no such zone."""
    return F.convert_timezone(F.lit("UTC"), known_zone(zone), epoch_to_utc_ntz(seconds))


def utc_date_of_epoch(seconds) -> Column:
    """UTC date of an epoch second, null if it is out of range."""
    return F.date_from_unix_date(F.floor(valid_epoch(seconds) / SECONDS_PER_DAY).cast("int"))


def hash_key(seed, key) -> Column:
    """A 60-bit integer drawn from ``md5(seed || ':' || key)``.

    It depends only on the seed and the row key, never on partitioning or row
    order, which makes every sample and split in the library reproducible.
    """
    text = F.concat_ws(":", col(seed).cast("string") if not isinstance(seed, (int, str)) else F.lit(str(seed)),
                       col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed, key) -> Column:
    """A uniform draw in [0, 1) from :func:`hash_key`."""
    return hash_key(seed, key) / F.lit(HASH_RANGE)


def camel_to_title(c) -> Column:
    """``totalRevenue`` -> ``Total Revenue``, ``netPPE`` -> ``Net Ppe``,
    ``52WeekChange`` -> ``52Week Change``.

    A space goes in at each lower-to-upper boundary; then every run of letters
    is capitalised with the rest of the run in lower case.
    """
    spaced = F.regexp_replace(col(c), r"([a-z])([A-Z])", "$1 $2")
    words = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(
        words,
        lambda w: F.when(w.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
        .otherwise(w))
    return F.array_join(titled, "")


def website_domain(url) -> Column:
    """Host part of a URL with every ``www.`` removed; '' when missing or without ``://``."""
    u = col(url)
    after = u.substr(F.instr(u, "://") + 3, F.lit(1 << 30))
    host = F.substring_index(after, "/", 1)
    return F.when(u.isNull() | (F.instr(u, "://") == 0), F.lit("")) \
        .otherwise(F.replace(host, F.lit("www."), F.lit("")))
