import datetime as dt
import json

from pyspark.sql import functions as F

from stratum.functions import jsoncols
from stratum.functions.timeparts import duration_seconds, parse_utc, utc_date, utc_day_of_week, utc_hour


def test_calendar_parts_ignore_session_time_zone(spark):
    # 2026-03-01 was a Sunday; 23:30 UTC is already Monday in Asia/Tokyo.
    ts = dt.datetime(2026, 3, 1, 23, 30, 5, 900000, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 2, 0, 0, 4, 100000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, end)], "a timestamp, b timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_hour("a").alias("h"), utc_day_of_week("a").alias("d"), utc_date("a").alias("day"),
                        duration_seconds("a", "b").alias("secs")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.h, row.d, row.day, row.secs) == (23, 1, dt.date(2026, 3, 1), 1799)


def test_invoice_dates_parse_as_utc_or_null(spark):
    df = spark.createDataFrame([("12/1/2010 8:26",), ("3/15/2026 17:05",), ("not a date",)], "s string")
    got = [r.t for r in df.select(parse_utc("s", "M/d/yyyy H:mm").alias("t")).collect()]
    assert got[0] == dt.datetime(2010, 12, 1, 8, 26)
    assert got[1] == dt.datetime(2026, 3, 15, 17, 5)
    assert got[2] is None


def test_order_lines_decode_field_by_field(spark):
    # Made-up order lines: a valid one, a quantity written as text, a truncated line, extra fields.
    lines = ['{"order_id": "A", "product": "Lamp", "quantity": 2, "price": 3.5, "country": "Peru ", "customer_id": "CUST-1"}',
             '{"order_id": "B", "quantity": "7", "price": 4, "extra": {"x": 1}}',
             '{"order_id": "C", "quantity": 1, "pri',
             '{"order_id": "D", "customer_id": null, "unknown": [1, 2]}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = [tuple(r) for r in df.select(*jsoncols.decode_order_line("line")).collect()]
    assert rows == [("A", "Lamp", 2, 3.5, "Peru ", "CUST-1"),
                    ("B", None, None, 4.0, None, None),
                    (None, None, None, None, None, None),
                    ("D", None, None, None, None, None)]


def test_payload_flattening_and_routing(spark):
    # Made-up API responses: code as number and text, an empty weather list, an error, broken JSON.
    payloads = ['{"cod": 200, "name": "Oslo", "main": {"temp": 280, "humidity": 70}, "wind": {"speed": 3.5}, '
                '"weather": [{"description": "mist"}, {"description": "rain"}], "dt": 5}',
                '{"cod": "200", "name": "Lima", "main": {"temp": 290.5, "humidity": 70.5}, "weather": []}',
                '{"cod": "404", "message": "city not found"}',
                '{"cod": 200, "name": "Ro',
                None]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    flat = [tuple(r) for r in df.select(*jsoncols.flatten_payload("payload")).collect()]
    assert flat[0] == ("Oslo", 280.0, 70, 3.5, "mist")
    assert flat[1] == ("Lima", 290.5, None, None, None)
    assert flat[2] == flat[3] == flat[4] == (None, None, None, None, None)
    codes = [tuple(r) for r in df.select(jsoncols.payload_code("payload").alias("c"),
                                         jsoncols.is_success(jsoncols.payload_code("payload")).alias("ok")).collect()]
    assert codes == [("200", True), ("200", True), ("404", False), (None, False), (None, False)]
    msgs = [json.loads(r.m) for r in df.limit(2).select(jsoncols.reading_message_json("payload").alias("m")).collect()]
    assert msgs[0] == {"city": "Oslo", "temp_k": 280.0, "humidity": 70.0, "wind_speed": 3.5, "weather": "mist",
                       "timestamp": 5}
    assert msgs[1] == {"city": "Lima", "temp_k": 290.5, "humidity": 70.5, "wind_speed": None, "weather": None,
                       "timestamp": None}


def test_message_values_tolerate_bad_bytes(spark):
    # Made-up message bytes with an invalid UTF-8 sequence inside the city name.
    raw = b'{"city": "Ab\xffc", "temp_k": 300, "humidity": "55", "timestamp": 9}'
    df = spark.createDataFrame([(bytearray(raw),), (bytearray(b"not json"),)], "value binary")
    rows = [tuple(r) for r in df.select(*jsoncols.decode_reading_value("value")).collect()]
    assert rows[0] == (raw.decode("utf-8", "replace")[10:14], 300.0, None, None, None, 9)
    assert rows[1] == (None,) * 6


def test_success_code_is_exact(spark):
    df = spark.createDataFrame([("200",), ("200.0",), (" 200",), (None,)], "c string")
    assert [r.ok for r in df.select(jsoncols.is_success(F.col("c")).alias("ok")).collect()] == [True, False, False, False]
