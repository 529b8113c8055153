"""Payload decoding against a strict Python JSON reading of the same text."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickenrich.functions.payload import _PLAIN_OBJECT, with_parsed_payload


def _refuse_constant(name):
    raise ValueError(name)


def strict_reading(value):
    """(uuid, reason) by the definition of a usable payload."""
    if value is None or value.strip(" \t\n\r") == "":
        return None, "empty"
    try:
        obj = json.loads(value, parse_constant=_refuse_constant)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    member = obj.get("uuid")
    if member is None:
        return None, "missing_uuid"
    if isinstance(member, str):
        return member, None
    return json.dumps(member, separators=(",", ":"), ensure_ascii=False), None


# Payloads made up for the test: each kind of usable and unusable message.
VECTORS = [
    ('{"uuid":"a"}', "a", None),
    ('{"uuid":"a","x":1}', "a", None),
    ('{"uuid":42}', "42", None),
    ('{"uuid":5.0,"uuid":"5"}', "5", None),
    ('{"uuid":"12e4","x":{"uuid":120000}}', "12e4", None),
    ('{"uuid":""}', "", None),
    ('{"uuid":{"a": 1}}', '{"a":1}', None),
    ('{"uuid":"a","uuid":"b"}', "b", None),
    ('{"uuid":"b","uuid":null}', None, "missing_uuid"),
    ('  {"uuid":"x"}\n', "x", None),
    ('{"uuid":" Mixed Case "}', " Mixed Case ", None),
    ('{"uuid":"caf\\u00e9"}', "café", None),
    ('{"uuid":"a"} junk', None, "malformed"),
    ('{"uuid":"a"}}', None, "malformed"),
    ('{"uuid":"a"},{"b":1}', None, "malformed"),
    ('{"uuid":', None, "malformed"),
    ('[{"uuid":"a"}]', None, "malformed"),
    ('{"uuid":"a"},0]', None, "malformed"),
    ('{"uuid":"a"},0] junk', None, "malformed"),
    ("7", None, "malformed"),
    ("{'uuid':'a'}", None, "malformed"),
    ('{"uuid":NaN}', None, "malformed"),
    ('{"uuid":01}', None, "malformed"),
    ('{"uuid":null}', None, "missing_uuid"),
    ('{"x":1}', None, "missing_uuid"),
    ('{"UUID":"a"}', None, "missing_uuid"),
    ("", None, "empty"),
    ("   \t", None, "empty"),
    (None, None, "empty"),
]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    rows = with_parsed_payload(df).orderBy("msg_id").collect()
    return [(r.uuid, r.reason) for r in rows]


def test_vectors(spark):
    got = _parse(spark, [v for v, _, _ in VECTORS])
    assert got == [(u, r) for _, u, r in VECTORS]


def test_numbers_stay_as_written(spark):
    texts = ["1.50", "1e5", "-0.10", "12345678901234567890.123456789", "7"]
    assert _parse(spark, ['{"x": 1, "uuid": ' + t + "}" for t in texts]) == [(t, None) for t in texts]
    assert _parse(spark, ['\f{"uuid":"a"}\v']) == [("a", None)]


def test_plain_messages_need_no_json_reader(spark):
    plain = ['{"uuid":"a"}', ' {"x": -1, "uuid": "a", "at": "b", "n":null}\n']
    others = ['{"uuid":"a",}', '{"uuid":"a","uuid":"b"}', '{"uuid":"a","x":01}', '{"uuid":"\\u0061"}', '{"uuid":"a\tb"}',
              '{"x":1 "uuid":"a"}', '{"x":{"uuid":"a"}}', '{"uuid":"a"} x', '{,"uuid":"a"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(plain + others)], "i long, v string")
    found = [r[0] for r in df.orderBy("i").select(F.regexp_extract("v", _PLAIN_OBJECT, 1)).collect()]
    assert found == ["a"] * len(plain) + [""] * len(others)
    want = [strict_reading(v) for v in plain + others]
    assert _parse(spark, plain + others) == want


def test_vectors_agree_with_strict_reading():
    for value, uuid, reason in VECTORS:
        assert strict_reading(value) == (uuid, reason), value


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(-1e6, 1e6) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=6,
)


@st.composite
def payloads(draw):
    obj = draw(st.dictionaries(st.sampled_from(["uuid", "UUID", "x", "idsite"]), json_values, max_size=3))
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    damage = draw(st.sampled_from(["none", "cut", "trail", "quote", "pad", "array"]))
    if damage == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "trail":
        text = text + " x"
    elif damage == "quote":
        text = text.replace('"', "'")
    elif damage == "pad":
        text = "\n " + text + " \t"
    elif damage == "array":
        text = "[" + text + "]"
    return text


def _same_reading(value, got, want):
    """Reasons and string uuids compare exactly; a uuid that is another JSON
    value compares as JSON, since escapes inside it may be written either way."""
    if got[1] != want[1]:
        return False
    if got[0] == want[0]:
        return True
    member = json.loads(value.strip())["uuid"]
    return not isinstance(member, str) and json.loads(got[0]) == json.loads(want[0])


@settings(max_examples=25, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_random_payloads_match_strict_reading(spark, values):
    for value, got in zip(values, _parse(spark, values)):
        assert _same_reading(value, got, strict_reading(value)), (value, got)
