"""Decoding of notification payloads.

A payload is usable when, trimmed of white space, it is exactly one strict
JSON object (double quotes, no trailing text) with a non-null member named
``uuid``; if the member repeats, the last one counts. A string uuid is taken
with its escapes decoded; a number is kept as written, any other JSON value as its compact JSON text.

Spark's JSON readers stop at the end of the first value and ignore what
follows, so strictness is checked by wrapping the payload as
``[payload,"hash of the payload"]``: that text reads as a two-element array
ending in the hash only when the payload is exactly one strict JSON value. Both readings run in the JVM with Jackson;
no Python is involved.

Most messages are plain: a flat object of a few members without escapes, one of
them a text named ``uuid``. A single pattern recognises these and gives their
uuid; only the others are read as above, which takes many times as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY = "empty"
MALFORMED = "malformed"
MISSING_UUID = "missing_uuid"
REASONS = (EMPTY, MALFORMED, MISSING_UUID)

# A number behind the key, as in "uuid": 1.50
_NUMBER_MEMBER = r'"uuid"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'

_TEXT_MEMBER = r'"uuid"\s*:\s*"([^"\\]*)"'

_TEXT = r'"[^"\\\x00-\x1F]*+"'
_OTHER_MEMBER = rf'(?!"uuid"){_TEXT}[ \t\n\r]*+:[ \t\n\r]*+(?:{_TEXT}|-?(?:0|[1-9][0-9]*+)|true|false|null)[ \t\n\r]*+'
_PLAIN_OBJECT = (
    rf'\A\s*+\{{[ \t\n\r]*+(?:{_OTHER_MEMBER},[ \t\n\r]*+){{0,20}}+'
    r'"uuid"[ \t\n\r]*+:[ \t\n\r]*+"([^"\\\x00-\x1F]++)"[ \t\n\r]*+'
    rf'(?:,[ \t\n\r]*+{_OTHER_MEMBER}){{0,20}}+\}}\s*+\z')

# Strict reading: no single quotes, no NaN or Infinity, no comments.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}


def _is_single_object(value: Column) -> Column:
    end = F.sha2(value, 256)  # text that the payload itself cannot hold
    wrapped = F.concat(F.lit("["), value, F.lit(',"'), end, F.lit('"]'))
    items = F.from_json(wrapped, "array<string>", _STRICT_JSON)
    single = value.startswith("{") & (F.size(items) == F.lit(2)) & (items.getItem(1) == end)
    return F.coalesce(single, F.lit(False))


def _as_written(member: Column, value: Column) -> Column:
    """The reader rewrites long and fractional numbers; this takes the last
    literal of equal value that stands behind the key. A text member that
    looks like a number is already as written."""
    literals = F.regexp_extract_all(value, F.lit(_NUMBER_MEMBER), F.lit(1))
    same = F.filter(literals, lambda n: n.try_cast("double") == member.try_cast("double"))
    is_text = F.array_contains(F.regexp_extract_all(value, F.lit(_TEXT_MEMBER), F.lit(1)), member)
    return F.when(member.rlike(r"^-?[0-9]") & ~is_text, F.coalesce(F.try_element_at(same, F.lit(-1)), member)).otherwise(member)


def _reason(blank: Column, single: Column, member: Column) -> Column:
    return (
        F.when(blank, F.lit(EMPTY))
        .when(~single, F.lit(MALFORMED))
        .when(member.isNull(), F.lit(MISSING_UUID))
    )


def with_parsed_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` with ``uuid`` and ``reason`` columns decoded from ``value``.

    The readings are made once per message, into their own
    columns, before the outcome is derived from them (a single CASE
    expression would re-evaluate them per branch).
    """
    plain = F.regexp_extract(F.col(value), _PLAIN_OBJECT, 1).alias("__plain")
    df = df.select("*", F.inline(F.array(F.struct(plain))))
    is_plain = F.col("__plain") != ""
    v = F.regexp_replace(F.col(value), r"^\s+|\s+\z", "")
    # The readings are produced by a generator, which later filters cannot be
    # pushed below; otherwise the optimizer would copy the JSON readings into
    # every filter and join condition that tests the outcome.
    member = _as_written(F.from_json(v, "uuid string", _STRICT_JSON).getField("uuid"), v)
    readings = F.struct(
        F.when(is_plain, F.col("__plain")).otherwise(member).alias("__member"),
        F.when(is_plain, F.lit(True)).otherwise(_is_single_object(v)).alias("__single"),
        F.when(is_plain, F.lit(False)).otherwise(v.isNull() | (v == "")).alias("__blank"),
    )
    staged = df.select("*", F.inline(F.array(readings)))
    reason = _reason(F.col("__blank"), F.col("__single"), F.col("__member"))
    return staged.withColumn("reason", reason).withColumn(
        "uuid", F.when(F.col("reason").isNull(), F.col("__member"))
    ).drop("__plain", "__member", "__single", "__blank")
