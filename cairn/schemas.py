"""Fixed schemas shared by readers, decoders and publishers.

Every field is nullable: the catalogue and the payloads are dirty, and a
missing value must become null rather than fail the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The catalogue's 17 columns, in the order the exports list them.  Columns
# bind by position, so this order is part of the file format.
HUT_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("system", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("elevation", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hut_url", T.StringType()),
        T.StructField("booking_url", T.StringType()),
        T.StructField("short_description", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("mileage_one_way", T.DoubleType()),
        T.StructField("elevation_gain", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("dogs", T.StringType()),
        T.StructField("snowmachine", T.StringType()),
        T.StructField("booking_notes", T.StringType()),
    ]
)

HUT_COLUMNS = [f.name for f in HUT_SCHEMA.fields]

# A GPS fix as carried in a topic message.
FIX_SCHEMA = T.StructType(
    [
        T.StructField("vehicle", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FIX_COLUMNS = [f.name for f in FIX_SCHEMA.fields]

# One broker record, as Spark's Kafka source delivers it.  The file-backed
# topic transport stores records with the same columns.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A device reading before it is published.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("anchor_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

WINDOW_STATS_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType(
                [
                    T.StructField("start", T.TimestampType()),
                    T.StructField("end", T.TimestampType()),
                ]
            ),
        ),
        T.StructField("vehicle", T.StringType()),
        T.StructField("count", T.LongType(), False),
        T.StructField("avg_speed", T.DoubleType()),
    ]
)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """View ``df`` as a declared record type, matching columns by name.

    Each declared field is selected and cast to its type, in declared order;
    other columns are dropped and a missing column raises at analysis time.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
