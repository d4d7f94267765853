"""Fixed read schemas for all tables.

Parquet columns are matched by name, case-insensitively. Columns missing from a file are read as null.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_INSTANT = TimestampType()
_WALL_CLOCK = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The twenty columns of a taxi meter record, as they appear in the monthly files.
METER_RECORD = _build_schema(
    vendorid=_INT,
    tpep_pickup_datetime=_WALL_CLOCK,
    tpep_dropoff_datetime=_WALL_CLOCK,
    passenger_count=_LONG,
    trip_distance=_DOUBLE,
    ratecodeid=_LONG,
    store_and_fwd_flag=_STRING,
    pulocationid=_INT,
    dolocationid=_INT,
    payment_type=_LONG,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    congestion_surcharge=_DOUBLE,
    airport_fee=_DOUBLE,
    cbd_congestion_fee=_DOUBLE,
)

# A meter record with a sequential trip ID.
TRIP = StructType([StructField("trip_id", _LONG), *METER_RECORD])

# One feature of the zone map; geometry is GeoJSON text.
ZONE = _build_schema(
    feature_id=_LONG, locationid=_INT, borough=_STRING, zone=_STRING, geometry=_STRING
)

# One incoming GeoJSON file with its full contents.
ZONE_FILE = _build_schema(
    file_id=_LONG, file_name=_STRING, received_at=_INSTANT, content=_STRING
)

# The twelve columns of a ping: the position of one ride at a given second.
PING = _build_schema(
    vendor_id=_INT,
    timestamp=_INSTANT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    day_of_week=_INT,
    hour=_INT,
    minute=_INT,
    second=_INT,
    microsecond=_LONG,
    fare_amount=_DOUBLE,
    tip_amount=_DOUBLE,
    total_profit=_DOUBLE,
)

# A ping with lineage columns: trip ID, matched zone feature IDs and sequence number.
TRACED_PING = StructType(
    [
        *_build_schema(
            trip_id=_LONG, pu_feature_id=_LONG, do_feature_id=_LONG, seq=_LONG
        ),
        *PING,
    ]
)

# One run of the per-minute export.
EXPORT_RUN = _build_schema(run_id=_LONG, launched_at=_INSTANT, attempt=_INT)

# One topic record; value is the JSON message.
TOPIC_RECORD = _build_schema(
    partition_id=_LONG, message_offset=_LONG, sent_at=_INSTANT, value=_STRING
)

# The eight fields of a message; timestamp is fractional epoch milliseconds.
MESSAGE = _build_schema(
    vendor_id=_INT,
    timestamp=_DOUBLE,
    lat=_DOUBLE,
    lon=_DOUBLE,
    day_of_week=_INT,
    fare_amount=_DOUBLE,
    tip_amount=_DOUBLE,
    total_profit=_DOUBLE,
)

# A decoded message; timestamp is integer epoch milliseconds.
EVENT = StructType(
    [StructField(f.name, _LONG) if f.name == "timestamp" else f for f in MESSAGE]
)

# The six columns of the serving table; timestamp is integer epoch milliseconds.
POSITION = _build_schema(
    lat=_DOUBLE,
    lon=_DOUBLE,
    fare_amount=_DOUBLE,
    tip_amount=_DOUBLE,
    total_profit=_DOUBLE,
    timestamp=_LONG,
)
