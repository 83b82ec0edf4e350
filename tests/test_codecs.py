"""Payload codecs and text forms on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.json_codec import (
    BANK_FIELDS,
    ORDER_FIELDS,
    PAYMENT_FIELDS,
    encode_compact,
    with_decoded,
    with_number,
)
from ledgerflow.functions.text import colour_fields, double_text

SAMPLE = '{"user":"ada","balance":17.28515625,"timestamp":"2026-03-09T21:40:07.123456789"}'

# (payload, decodes strictly, extracted balance); the payloads are made up for the test.
BANK_CASES = [
    (SAMPLE, True, 17.28515625),
    (SAMPLE[:-1] + ',"note":"extra field"}', True, 17.28515625),
    ('{"user":"a","balance":1}', False, 1.0),
    (SAMPLE.replace('"ada"', "7"), False, 17.28515625),
    (SAMPLE.replace("17.28515625", '"1.5"'), False, None),
    (SAMPLE.replace("17.28515625", "null"), False, None),
    (SAMPLE.replace('.123456789"', '.123456789Z"'), False, 17.28515625),
    (SAMPLE.replace("2026-03-09", "2026-02-30"), False, 17.28515625),
    (SAMPLE + " trailing", False, None),
    (SAMPLE + "][{}", False, None),
    (SAMPLE + ",{}", False, None),
    (SAMPLE + " \n", True, 17.28515625),
    (SAMPLE[:-1] + ',"note":1,"note":2}', True, 17.28515625),
    (SAMPLE.replace('456789"', '456789\\n"'), False, 17.28515625),
    ('{"user":"a","balance":2,"timestamp":"2025-05-04T09:58"}', True, 2.0),
    ("{oops", False, None),
    ("[1]", False, None),
    ("{'user':'a','balance':1,'timestamp':'2025-05-04T09:58:18'}", False, None),
    ("null", False, None),
    ("", False, None),
    (None, False, None),
]


def test_bank_decoding(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in BANK_CASES], "value string")
    out = with_number(with_decoded(df, BANK_FIELDS, out="d"), "balance", out="b").collect()
    for (value, ok, bal), row in zip(BANK_CASES, out):
        assert (row["d"] is not None) == ok, value
        assert row["b"] == bal, value
    first = out[0]["d"]
    assert first["user"] == "ada"
    assert first["event_time"] == dt.datetime(2026, 3, 9, 21, 40, 7, 123456)


# Order payloads made up for the test, several deliberately broken.
ORDER_CASES = [
    ('{"orderId":"o1","userId":"u1","products":["a","a"],"amount":1000}', True),
    ('{"orderId":"o1","userId":"u1","products":[],"amount":1000.0,"x":1}', True),
    ('{"orderId":"o1","userId":"u1","products":["a",7],"amount":1}', False),
    ('{"orderId":"o1","userId":"u1","products":["a",null],"amount":1}', False),
    ('{"orderId":"o1","userId":"u1","products":null,"amount":1}', False),
    ('{"orderId":"o1","userId":"u1","amount":1}', False),
    ('{"orderId":"o1","userId":"u1","products":["a"],"amount":"1"}', False),
    ('{"userId":"u1","products":["a"],"amount":1}', False),
    ('{"orderId":"o1","userId":"u1","products":["a"],"am', False),
]


def test_order_decoding_and_round_trip(spark):
    df = spark.createDataFrame([(v,) for v, _ in ORDER_CASES], "value string")
    decoded = with_decoded(df, ORDER_FIELDS, out="d")
    rows = decoded.collect()
    for (value, ok), row in zip(ORDER_CASES, rows):
        assert (row["d"] is not None) == ok, value
    assert rows[0]["d"]["products"] == ["a", "a"]
    assert rows[0]["d"]["amount"] == rows[1]["d"]["amount"] == 1000.0
    encoded = decoded.where("d IS NOT NULL").select(encode_compact(
        F.col("d.order_id").alias("orderId"), F.col("d.user_id").alias("userId"),
        F.col("d.products").alias("products"), F.col("d.amount").alias("amount")).alias("j"))
    texts = [r["j"] for r in encoded.collect()]
    assert texts[0] == '{"orderId":"o1","userId":"u1","products":["a","a"],"amount":1000.0}'
    back = with_decoded(spark.createDataFrame([(t,) for t in texts], "value string"), ORDER_FIELDS, out="d").collect()
    assert [r["d"] for r in back] == [r["d"] for r in rows[:2]]


def test_payment_status_kept_exactly(spark):
    # Payment payloads made up for the test, some deliberately broken.
    vals = ['{"orderId":"o1","status":" PAID"}', '{"orderId":"o1","status":null}',
            '{"orderId":"o1"}', '{"orderId":"o1","status":PAID}']
    rows = with_decoded(spark.createDataFrame([(v,) for v in vals], "value string"), PAYMENT_FIELDS, out="d").collect()
    assert rows[0]["d"]["status"] == " PAID"
    assert [r["d"] for r in rows[1:]] == [None, None, None]


@pytest.mark.parametrize("x", [100.0, -4.0, 1e7, 12345678.125, 3.6144256591796875e-4, 1e-30, 0.1 + 0.2,
                               -0.0, 2.5e24, 1e300])
def test_double_text_round_trips(spark, x):
    text = spark.createDataFrame([(x,)], "x double").select(double_text(F.col("x"))).first()[0]
    assert float(text) == x
    if 1e-20 <= abs(x) < 1e25:
        assert "E" not in text


def test_colour_fields(spark):
    # Made-up colour lines, including odd ones.
    lines = ["john,red", "Ann,GREEN,x", "garbage", "eve,", ",red", "a,,red", " Bob , Blue ",
             "ＲＥＤ,ＧＲＥＥＮ", None, ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    user, colour = colour_fields(F.col("value"))
    got = [(r[0], r[1]) for r in df.select(user, colour).collect()]
    assert got[0] == ("john", "red")
    assert got[1] == ("ann", "green")
    assert got[2][1] is None and got[3][1] is None and got[5][1] is None
    assert got[4] == ("", "red")
    assert got[6] == (" bob ", " blue ")
    assert got[7] == ("ｒｅｄ", "ｇｒｅｅｎ")
    assert got[8][1] is None and got[9][1] is None
