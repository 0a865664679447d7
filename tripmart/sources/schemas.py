"""Declared schemas of the inputs and of the lake trip table.

Reading with a declared schema skips inference, fixes the column types the
jobs rely on and makes a drifted file fail loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed trip files of the current layout: the vendors' 19 columns plus origin.
RAW_TRIPS = _struct(
    ("VendorID", _I),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("RatecodeID", _D),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("source_file", _S),
    ("source_row", _L),
)

# Older landed files: wider integer ids, integer counts and no airport_fee.
RAW_TRIPS_LEGACY = _struct(
    ("VendorID", _L),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("source_file", _S),
    ("source_row", _L),
)

# Raw column -> (lake column, lake type) of the 11-column lake trip table.
LAKE_COLUMNS = [
    ("VendorID", "vendor_id", _I),
    ("tpep_pickup_datetime", "pickup_datetime", _TS),
    ("tpep_dropoff_datetime", "dropoff_datetime", _TS),
    ("passenger_count", "passenger_count", _I),
    ("trip_distance", "trip_distance", _D),
    ("PULocationID", "pu_location_id", _I),
    ("DOLocationID", "do_location_id", _I),
    ("payment_type", "payment_type", _I),
    ("fare_amount", "fare_amount", _D),
    ("tip_amount", "tip_amount", _D),
    ("total_amount", "total_amount", _D),
]
LAKE_TRIPS = _struct(*[(lake, t) for _, lake, t in LAKE_COLUMNS])

# Zone seed as landed.
ZONE_SEED = _struct(("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

# Messages of the live trip topic.
TRIP_FEED = _struct(
    ("kafka_partition", _I),
    ("kafka_offset", _L),
    ("kafka_ts", _TS),
    ("msg_key", _S),
    ("payload", _S),
)

# The same messages in files of a consumer that writes wider partition numbers.
TRIP_FEED_FILE = _struct(("kafka_partition", _L), *[(f.name, f.dataType) for f in TRIP_FEED.fields[1:]])

# JSON payload of one trip message. Every field is read as text first so that
# numbers sent as strings ("12.30") and timestamps as text both parse; the
# typed lake columns are derived from these.
FEED_PAYLOAD_FIELDS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
]
FEED_PAYLOAD = _struct(*[(name, _S) for name in FEED_PAYLOAD_FIELDS])

LINEAGE_EVENTS = _struct(
    ("event_time", _TS),
    ("event_type", _S),
    ("namespace", _S),
    ("job", _S),
    ("run_id", _S),
    ("inputs", T.ArrayType(_S)),
    ("outputs", T.ArrayType(_S)),
)

COLUMN_LINEAGE = _struct(
    ("src_dataset", _S), ("src_column", _S), ("dst_dataset", _S), ("dst_column", _S)
)

TEST_RESULTS = _struct(
    ("run_at", _TS), ("model_name", _S), ("test_name", _S), ("status", _S), ("failures", _L)
)

QUALITY_RULES = _struct(
    ("rule_id", _I),
    ("model_name", _S),
    ("test_name", _S),
    ("rule_type", _S),
    ("column_name", _S),
    ("severity", _S),
    ("params", _S),
    ("enabled", T.BooleanType()),
)

# Input tables by name, as the jobs find them in a source folder.
TABLES = {
    "raw_trips": RAW_TRIPS,
    "raw_trips_legacy": RAW_TRIPS_LEGACY,
    "zone_lookup": ZONE_SEED,
    "trip_feed": TRIP_FEED,
    "lineage_events": LINEAGE_EVENTS,
    "column_lineage": COLUMN_LINEAGE,
    "test_results": TEST_RESULTS,
    "quality_rules": QUALITY_RULES,
}
