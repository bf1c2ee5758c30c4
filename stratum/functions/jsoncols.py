"""JSON decoding and encoding of orders, API payloads and reading messages.

Decoding uses ``from_json`` in permissive mode: text that is not one JSON
object gives nulls in every field, a field of the wrong JSON type is null on
its own, and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Declared schema of one order line.
ORDER_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("product", StringType()),
    StructField("quantity", IntegerType()),
    StructField("price", DoubleType()),
    StructField("country", StringType()),
    StructField("customer_id", StringType()),
])

ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

# The parts of a current-weather API response the jobs read. ``cod`` is read as
# text so that both the number 200 and the string "200" arrive as "200".
PAYLOAD_SCHEMA = StructType([
    StructField("cod", StringType()),
    StructField("name", StringType()),
    StructField("dt", LongType()),
    StructField("main", StructType([
        StructField("temp", DoubleType()),
        StructField("humidity", LongType()),
    ])),
    StructField("wind", StructType([StructField("speed", DoubleType())])),
    StructField("weather", ArrayType(StructType([StructField("description", StringType())]))),
])

# The same response read for publishing, where humidity keeps any number.
PAYLOAD_PUBLISH_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("dt", LongType()),
    StructField("main", StructType([
        StructField("temp", DoubleType()),
        StructField("humidity", DoubleType()),
    ])),
    StructField("wind", StructType([StructField("speed", DoubleType())])),
    StructField("weather", ArrayType(StructType([StructField("description", StringType())]))),
])

# Declared schema of one flat reading message on the readings topic.
READING_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("temp_k", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("wind_speed", DoubleType()),
    StructField("weather", StringType()),
    StructField("timestamp", LongType()),
])

READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

_PERMISSIVE = {"mode": "PERMISSIVE"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_object(text, schema: StructType) -> Column:
    """Struct of the declared fields of one JSON object held as text."""
    return F.from_json(_col(text), schema, _PERMISSIVE)


def utf8_text(binary) -> Column:
    """Binary message bytes as text; invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def decode_order_line(line) -> list[Column]:
    """The six order fields of one JSON line."""
    parsed = decode_object(line, ORDER_SCHEMA)
    return [parsed.getField(name).alias(name) for name in ORDER_FIELDS]


def decode_reading_value(value) -> list[Column]:
    """The six reading fields of one binary message value."""
    parsed = decode_object(utf8_text(value), READING_SCHEMA)
    return [parsed.getField(name).alias(name) for name in READING_FIELDS]


def flatten_payload(payload) -> list[Column]:
    """Reading fields of one API response: city, temp_k, humidity, wind_speed, weather."""
    parsed = decode_object(payload, PAYLOAD_SCHEMA)
    return [
        parsed.getField("name").alias("city"),
        parsed.getField("main").getField("temp").alias("temp_k"),
        parsed.getField("main").getField("humidity").alias("humidity"),
        parsed.getField("wind").getField("speed").alias("wind_speed"),
        F.get(parsed.getField("weather"), 0).getField("description").alias("weather"),
    ]


def payload_code(payload) -> Column:
    """The response code as text, or null when absent or unparseable."""
    return decode_object(payload, PAYLOAD_SCHEMA).getField("cod")


def is_success(code_text) -> Column:
    """True exactly when the response code is 200 (number or text)."""
    return F.coalesce(_col(code_text) == F.lit("200"), F.lit(False))


def reading_message_json(payload) -> Column:
    """A flat reading message as JSON text, nulls written as JSON null."""
    parsed = decode_object(payload, PAYLOAD_PUBLISH_SCHEMA)
    reading = F.struct(
        parsed.getField("name").alias("city"),
        parsed.getField("main").getField("temp").alias("temp_k"),
        parsed.getField("main").getField("humidity").alias("humidity"),
        parsed.getField("wind").getField("speed").alias("wind_speed"),
        F.get(parsed.getField("weather"), 0).getField("description").alias("weather"),
        parsed.getField("dt").alias("timestamp"),
    )
    return F.to_json(reading, {"ignoreNullFields": "false"})
