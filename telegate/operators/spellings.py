"""Devices whose id arrives in several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normal_form(device_id: str) -> str:
    """The id without differences of case, width, dashes, blanks and invisible characters."""
    kinds = [(c, unicodedata.category(c)) for c in unicodedata.normalize("NFKC", device_id).casefold()]
    return "".join("-" if kind == "Pd" else c for c, kind in kinds if kind[0] != "Z" and kind not in ("Cc", "Cf"))


@F.pandas_udf(StringType())
def _normal_forms(ids: pd.Series) -> pd.Series:
    return ids.map(normal_form)


def spelling_variants(devices: DataFrame) -> DataFrame:
    """Every spelling of the devices that have two or more, mapped to the main one.

    ``devices`` has one row per message with its ``device_id``. The spelling of most messages
    is the main one, the first in binary order among equals. Ids without a visible character
    name no device. Messages are counted before ids are compared, so only distinct ids reach
    Python and the second shuffle.
    """
    counted = devices.where("device_id is not null").groupBy("device_id").agg(F.count("*").alias("n_messages"))
    named = counted.withColumn("form", _normal_forms("device_id")).where("form <> ''")
    main = named.groupBy("form").agg(F.min_by("device_id", F.struct(-F.col("n_messages"), "device_id")).alias("main_device_id"), F.count("*").alias("spellings"))
    return named.join(main.where("spellings > 1"), "form").select("device_id", "main_device_id", "n_messages")
