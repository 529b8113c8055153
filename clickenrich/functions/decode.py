"""Column expressions that turn the tracker's stored encodings into readable values.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and are safe under ANSI mode: every conversion
that could fail is guarded first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickenrich.functions.columns import as_column

# A timestamp written by the tracker: YYYY-MM-DD HH:MM:SS.
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A time of day HH:MM:SS with hours 00-23 and minutes and seconds 00-59.
_TIME_OF_DAY_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Hex text of a value that fits in 32 bits, whatever the number of leading zero bytes.
_FITS_32_BITS = r"^0*[0-9A-F]{1,8}$"


def visitor_id_text(c: Column | str) -> Column:
    """Binary visitor id as an unsigned big-endian decimal string.

    Null when the value is null, empty or longer than 8 bytes; ids above
    2^63-1 stay exact because the arithmetic is done by ``conv`` on text.
    """
    c = as_column(c)
    n = F.octet_length(c)
    return F.when((n >= 1) & (n <= 8), F.conv(F.hex(c), 16, 10))


def config_fingerprint(c: Column | str) -> Column:
    """Base64 (24 characters, padded) of the MD5 digest of the raw bytes."""
    c = as_column(c)
    return F.base64(F.unhex(F.md5(c)))


def ipv4_text(c: Column | str) -> Column:
    """Binary address as a dotted quad, when its unsigned value fits in 32 bits.

    The value counts, not the length: an IPv6 field of zeros ending in 01 is
    0.0.0.1. Null, empty, ordinary and IPv4-mapped IPv6 values give null.
    """
    c = as_column(c)
    h = F.hex(c)
    n = F.conv(F.right(h, F.lit(8)), 16, 10).cast("bigint")
    octets = [F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    dotted = F.concat(octets[0], F.lit("."), octets[1], F.lit("."), octets[2], F.lit("."), octets[3])
    return F.when(h.rlike(_FITS_32_BITS), dotted)


def datetime_text_to_timestamp(c: Column | str) -> Column:
    """Text YYYY-MM-DD HH:MM:SS as a zone-less timestamp; null when null,
    all zeros, in another form, or not a real calendar date and time."""
    c = as_column(c)
    return F.when(c.rlike(_DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def time_of_day_text(c: Column | str) -> Column:
    """The stored text when it is a valid HH:MM:SS time of day, else null."""
    c = as_column(c)
    return F.when(c.rlike(_TIME_OF_DAY_TEXT), c)
