"""Deliberate corruption of valid rows, to exercise a contract end to end.

Rows are assigned a fault by a slot computed from their message id, so the
outcome does not depend on partitioning or on the order rows are processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegate.functions.timefn import iso_utc_text


@dataclass(frozen=True)
class Fault:
    name: str
    first_slot: int
    last_slot: int


# Slot = (seq * 37) mod 100; each fault owns a range of slots.
TELEMETRY_FAULTS = (
    Fault("missing_device", 0, 4),
    Fault("text_temperature", 5, 9),
    Fault("hot_temperature", 10, 14),
)
SLOT_MULTIPLIER = 37
SLOTS = 100


def fault_slot(seq: Column) -> Column:
    """The fault slot of a message id, 0 to 99."""
    return F.pmod(seq * F.lit(SLOT_MULTIPLIER), F.lit(SLOTS))


def inject_faults(clean: DataFrame, faults=TELEMETRY_FAULTS) -> DataFrame:
    """Turn clean rows into JSON message bodies, corrupting the rows whose slot a
    fault owns: the device key removed, the temperature as text, or the
    temperature out of range. Returns ``seq``, ``fault`` and ``body``."""
    slot = fault_slot(F.col("seq"))
    fault = F.lit("none")
    for f in reversed(faults):
        fault = F.when(slot.between(f.first_slot, f.last_slot), F.lit(f.name)).otherwise(fault)
    ts = iso_utc_text("event_timestamp").alias("timestamp")
    device = F.col("device_id").alias("device_id")
    temp = F.col("temperature_value").alias("temperature")
    hum = F.col("humidity_value").alias("humidity")
    bodies = {
        "none": F.struct(device, ts, temp, hum),
        "missing_device": F.struct(ts, temp, hum),
        "text_temperature": F.struct(device, ts, F.lit("SENSOR_FAULT").alias("temperature"), hum),
        "hot_temperature": F.struct(device, ts, F.lit(500.0).alias("temperature"), hum),
    }
    f = F.col("fault")
    body = F.to_json(bodies["none"])
    for name in ("missing_device", "text_temperature", "hot_temperature"):
        body = F.when(f == name, F.to_json(bodies[name])).otherwise(body)
    return clean.select("seq", "device_id", "event_timestamp", "temperature_value",
                        "humidity_value", fault.alias("fault")).select(
        "seq", "fault", body.alias("body")
    )
