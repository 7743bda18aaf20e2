"""Message payload codecs: pipe-delimited text and JSON fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.schemas import FIX_SCHEMA

# Instants inside fix payloads: ISO-8601, milliseconds, offset written as
# +00:00 or Z.  Parsing accepts a missing fraction; writing always emits it.
FIX_TIME_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
FIX_TIME_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"

_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampFormat": FIX_TIME_PARSE_FORMAT,
    "timeZone": "UTC",
    # Text such as "NaN" or "Infinity" in a number field is not a number.
    "allowNonNumericNumbers": "false",
}

_ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": FIX_TIME_WRITE_FORMAT,
    "timeZone": "UTC",
}

# The sample payload whose field set drives decoding by example.
FIX_KEY_SAMPLE = '{"vehicle":"","timestamp":""}'


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_delimited(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """Join fields with ``sep``, writing a null field as the text ``null``.

    Nothing is escaped: a separator inside a field stays as it is, so the
    reader sees an extra field.  This is the catalogue topic's wire format.
    """
    return F.concat_ws(sep, *[F.coalesce(_as_col(c).cast("string"), F.lit("null")) for c in cols])


def decode_fix_json(payload: Column | str, fields: Sequence[str] = tuple(FIX_SCHEMA.names)) -> Column:
    """Parse a JSON fix into a struct of the six fix fields, or those of them named.

    Parsing is permissive: a payload that is not a JSON object yields a struct
    of nulls, a mistyped field is null while the others stay, unknown fields
    are ignored and names match case-sensitively.  A bare number in the time
    field is read as whole epoch seconds.
    """
    return F.from_json(_as_col(payload).cast("string"), StructType([FIX_SCHEMA[f] for f in fields]), _DECODE_OPTIONS)


def encode_fix_json(
    vehicle: Column | str = "vehicle",
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
    speed: Column | str = "speed",
    heading: Column | str = "heading",
    timestamp: Column | str = "timestamp",
) -> Column:
    """Write a fix as a JSON object with its six keys in declared order.

    Null fields are written as JSON null and the time as
    ``yyyy-MM-ddTHH:mm:ss.SSS+00:00`` in UTC.
    """
    body = F.struct(
        _as_col(vehicle).cast("string").alias("vehicle"),
        _as_col(latitude).cast("double").alias("latitude"),
        _as_col(longitude).cast("double").alias("longitude"),
        _as_col(speed).cast("double").alias("speed"),
        _as_col(heading).cast("double").alias("heading"),
        _as_col(timestamp).cast("timestamp").alias("timestamp"),
    )
    return F.to_json(body, _ENCODE_OPTIONS)


def decode_by_example(payload: Column | str, sample: str = FIX_KEY_SAMPLE) -> Column:
    """Parse a payload against the field set of a sample JSON document.

    The schema is derived from ``sample`` by Spark at planning time; every
    field the sample holds as text comes back as text.
    """
    return F.from_json(_as_col(payload).cast("string"), F.schema_of_json(F.lit(sample)))


def parse_fix_time(text: Column | str) -> Column:
    """Read ISO-8601 instant text; anything else (bare numbers included) is null."""
    return F.try_to_timestamp(_as_col(text), F.lit(FIX_TIME_PARSE_FORMAT))
