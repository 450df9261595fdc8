"""Column expressions that turn topic payloads into typed readings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.schema import CORRUPT_FIELD, WIRE_FIELDS, WIRE_SCHEMA

# An ISO-8601 date-time: date, 'T', time, optional fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
# JSON as the standard has it; Spark's reader is more lenient by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
# Words for infinity that Spark's reader takes beside "Infinity" and "-Infinity".
OTHER_INFINITIES = ["INF", "+INF", "-INF", "+Infinity"]


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object and nothing else.

    In brackets it is then an array of one element. Only a text that closes
    the bracket itself could pass as well; one that might is parsed again as
    the value of a field, where it can't.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_: string>>", _STRICT)) == 1
    inside = F.from_json(F.concat(F.lit('{"_": '), text, F.lit("}")), "_ struct<_: string>", _STRICT)["_"].isNotNull()
    whole = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & alone & (~text.rlike(r"\}\s*\]") | inside)
    return F.coalesce(whole, F.lit(False))


def utf8_text(value: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_event_time(ts_text: Column) -> Column:
    """The instant an ISO-8601 date-time names, else null.

    A zone suffix (``Z`` or ``+hh:mm``) is honoured; text without one is read
    as UTC whatever the session time zone is. Anything else, such as dates
    without a time, a space for ``T`` or other layouts, gives null.
    """
    with_zone = F.when(ts_text.rlike(HAS_ZONE), ts_text).otherwise(F.concat(ts_text, F.lit("Z")))
    return F.when(ts_text.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def decode_payload(df: DataFrame, text_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Parse a JSON text column into the reading columns.

    Output: ``keep`` columns, then ``ts_text, client_id, device_id,
    latency_ms, throughput_mbps, availability_pct, is_anomaly, event_time,
    corrupt_record``. A field holding the wrong JSON type is null and the
    whole text lands in ``corrupt_record``; text that is not one JSON object
    nulls every field and is kept there too.

    Most payloads are standard JSON without inner objects and are parsed
    once. Only the others are looked at closely.
    """
    keep = keep or []
    staged = df.select(
        *keep, F.col(text_col).alias("_text"), F.from_json(text_col, WIRE_SCHEMA, _PERMISSIVE | _STRICT).alias("_plain")
    )
    text = F.col("_text")
    plain = F.col(f"_plain.{CORRUPT_FIELD}").isNull() & text.rlike(r"^\s*\{[^}]*\}\s*$")
    closely = F.struct(F.from_json(text, WIRE_SCHEMA, _PERMISSIVE).alias("r"), is_one_object(text).alias("whole"))
    staged = staged.select(*keep, "_text", "_plain", F.when(~F.coalesce(plain, F.lit(False)), closely).alias("_other"))
    whole = F.col("_other.whole")
    other = {
        wire: (F.abs(f"_other.r.{wire}") == float("inf")) & F.get_json_object("_text", f"$.{wire}").isin(OTHER_INFINITIES)
        for wire, _, kind in WIRE_FIELDS
        if kind == T.DoubleType()
    }
    other = {wire: F.coalesce(found, F.lit(False)) for wire, found in other.items()}
    fields = [
        F.when(F.col("_other").isNull(), F.col(f"_plain.{wire}"))
        .when(whole & ~other.get(wire, F.lit(False)), F.col(f"_other.r.{wire}"))
        .alias(name)
        for wire, name, _ in WIRE_FIELDS
    ]
    corrupt = (
        F.when(F.col("_other").isNull() | text.isNull(), F.lit(None).cast("string"))
        .when(~whole | reduce(or_, other.values()), text)
        .otherwise(F.col(f"_other.r.{CORRUPT_FIELD}"))
    )
    out = staged.select(*keep, *fields, corrupt.alias("corrupt_record"))
    reading = F.struct(
        *[F.col(name) for _, name, _ in WIRE_FIELDS],
        parse_event_time(F.col("ts_text")).alias("event_time"),
        F.col("corrupt_record"),
    )
    # The decoded row comes out of a one-element generator: filters on its
    # columns (such as window()'s null check on event_time) then run on the
    # decoded values instead of being pushed down and re-parsing the JSON.
    return out.select(*keep, F.inline(F.array(reading)))
