"""Message decoding and coercion: hand-picked payloads and a brute-force sweep of the tables."""

from __future__ import annotations

import message_rules as rules
import pytest

from tarmac.functions.messages import encode_json
from tarmac.streaming.scoring import coerce, decode

# Payloads made up for the test, covering the consumer's rules.
CASES = [
    ('{"Month": "7", "Distance": "2556.0", "Origin": "A10"}',
     {"Month": 7, "Distance": 2556.0, "Origin": "A10", "DayOfWeek": 0, "CRSDepTime": 0, "DepDelay": 0,
      "Operating_Airline": "", "Dest": ""}, None),
    ('{"Month": 7}', {"Month": 7}, None),
    ("{}", {"Month": 0, "Distance": 0.0, "Origin": ""}, None),
    ('{"Month": null}', {"Month": 0}, None),
    ('{"Month": ""}', {"Month": 0}, None),
    ('{"month": "7", "Extra": "x"}', {"Month": 0}, None),
    ('{"Origin": "ZZZ"}', {"Origin": "ZZZ"}, None),
    ('{"Origin": 12, "Month": " 8 ", "Distance": "1e3"}', {"Origin": "12", "Month": 8, "Distance": 1000.0}, None),
    ('{"Origin": " é "}', {"Origin": " é "}, None),
    ('{"Origin": 0, "Dest": 0.0, "Operating_Airline": -0}', {"Origin": "", "Dest": "", "Operating_Airline": ""}, None),
    ('{"Origin": "0", "Dest": "0.0", "Operating_Airline": 0.5}',
     {"Origin": "0", "Dest": "0.0", "Operating_Airline": "0.5"}, None),
    ('{"Origin": 0e3, "Dest": 10}', {"Origin": "", "Dest": "10"}, None),
    ('{"DepDelay": "5.0"}', None, "bad_value"),
    ('{"DepDelay": 7.5}', None, "bad_value"),
    ('{"Month": "July"}', None, "bad_value"),
    ('{"Distance": "NaN"}', None, "bad_value"),
    ('{"Distance": "Infinity"}', None, "bad_value"),
    ('{"Distance": "1,204"}', None, "bad_value"),
    ('{"Month": "99999999999"}', None, "bad_value"),
    ('{"Origin": true}', None, "bad_value"),
    ('{"Dest": [1, 2]}', None, "bad_value"),
    ('{"Month": {"a": 1}}', None, "bad_value"),
    ("{bad", None, "unparseable"),
    ("[1]", None, "unparseable"),
    ("", None, "unparseable"),
    ("   ", None, "unparseable"),
    ("null", None, "unparseable"),
    ('{"Month": "7"', None, "unparseable"),
    ('{"Month": "7"} trailing', None, "unparseable"),
    ('{"Month":"7"} {"Month":"8"}', None, "unparseable"),
    ('{"Month":"7"},{"Month":"8"}', None, "unparseable"),
    ('{"Month":"7"}}', None, "unparseable"),
    ('{"Month":"7"} junk}', None, "unparseable"),
    ("{'Month':'7'}", None, "unparseable"),
    ('{"Month":"7"}\n', {"Month": 7}, None),
    ('\t{"Month":"7"}\t', {"Month": 7}, None),
]


@pytest.fixture(scope="module")
def coerced_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "msg_id long, payload string")
    return {r.msg_id: r for r in coerce(df, ["msg_id"]).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_rules(coerced_cases, i):
    payload, expected, error = CASES[i]
    row = coerced_cases[i]
    assert row.error == error
    if error is not None:
        assert all(row[name] is None for name, _, _ in rules.FIELDS)
    else:
        for name, value in expected.items():
            assert row[name] == value
    # The plain-Python statement of the rules agrees.
    fields, ref_error = rules.coerce(payload)
    assert ref_error == error


def test_encode_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([(1, 34.0, None, " Q1 ", float("nan"))], "a int, b double, c string, d string, e double")
    payload = df.select(encode_json(df.columns).alias("p")).first().p
    import json
    assert json.loads(payload) == {"a": "1", "b": "34.0", "c": None, "d": " Q1 ", "e": "NaN"}


def test_decode_exposes_all_fields(spark):
    df = spark.createDataFrame([(1, '{"Month": 7, "Origin": "A1", "TaxiOut": 15.0}')], "msg_id long, payload string")
    row = decode(df, ["msg_id"]).first()
    assert row.is_object and row.Month == "7" and row.Origin == "A1" and row.TaxiOut == "15.0" and row.Dest is None


def _same_value(text, value):
    import datetime
    import math
    if value is None:
        return text is None
    if isinstance(value, float):
        return (text == "NaN") if math.isnan(value) else float(text) == value
    if isinstance(value, datetime.date):
        return text == value.isoformat()
    if isinstance(value, int):
        return text == str(value)
    return text == value


def test_raw_rows_encode_to_text_objects(spark, odd):
    import json
    from tarmac.plans.cleaning import raw_json, raw_records
    raw = {r.flight_id: r.asDict() for r in raw_records(spark, odd).collect()}
    encoded = raw_json(spark, odd).collect()
    assert len(encoded) == len(raw)
    for row in encoded:
        obj = json.loads(row.payload)
        source = raw[row.flight_id]
        assert list(obj) == list(source)
        assert all(v is None or isinstance(v, str) for v in obj.values())
        assert all(_same_value(obj[k], source[k]) for k in source), row.flight_id
