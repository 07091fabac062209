"""Declared schemas of the stored tables and readers that apply them.

Tables are read with their declared schema rather than an inferred one, so a scan
is stable across files and Parquet can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw topic as landed: one row per delivered message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

# The envelope every gate stage works on: message id, body bytes, arrival time.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("temperature_value", T.DoubleType()),
        T.StructField("humidity_value", T.DoubleType()),
        T.StructField("is_valid_record", T.IntegerType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("raw_payload_content", T.StringType()),
        T.StructField("error_reason_description", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

# What the continuous gates wrote, one line per message of each write.
WRITE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("gate_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "telemetry_messages": MESSAGE_SCHEMA,
    "clean_readings": CLEAN_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "gate_write_log": WRITE_LOG_SCHEMA,
}


def table_location(tables_dir: str, name: str) -> str:
    """Where table ``name`` of a tables folder is stored."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table of ``tables_dir`` by name.

    Known tables are read with their declared schema; any other table with the
    schema its files carry.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(tables_dir, name))


def is_folder(spark: SparkSession, location: str) -> bool:
    """True if ``location`` is a folder on whatever file system holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw topic, projected to the gate's envelope.

    Messages are parsed where they are read. Set ``spark.telegate.messagePartitions`` to
    deal them out by id first, for a topic stored in fewer row groups than there are cores.
    """
    envelope = read_table(spark, tables_dir, "telemetry_messages").select(*ENVELOPE_SCHEMA.fieldNames())
    partitions = spark.conf.get("spark.telegate.messagePartitions", None)
    return envelope.repartition(int(partitions), "seq") if partitions else envelope


def read_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean table, with its declared schema."""
    return read_table(spark, tables_dir, "clean_readings")


def read_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dead-letter table, with its declared schema."""
    return read_table(spark, tables_dir, "dead_letters")
