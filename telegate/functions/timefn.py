"""Time expressions: reading payload times, bucketing, formatting, stamping.

Buckets are computed on epoch microseconds with exact integer arithmetic, so a
minute or hour is the UTC one whatever the session time zone, and truncation
goes toward the past also before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telegate.functions.payload import DECIMAL_TEXT, json_kind, variant_text

# ISO-8601 text the contract accepts: a date, optionally 'T' or one space and
# hh:mm, optional :ss with 1 to 6 fraction digits, then optionally Z or +hh:mm.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Decimals beyond the fourteenth: all zero, or not.
FINE_ZEROS = r"(\.[0-9]{14})0+\z"
FINE_DIGITS = r"(\.[0-9]{14})[0-9]+\z"

# A decimal number with an exponent: sign, digits before and after the point, exponent.
SCIENTIFIC = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]{1,3})\z"
MAX_EXPONENT = 1000

# Epoch numbers whose absolute value exceeds this are milliseconds, else seconds.
EPOCH_MILLIS_ABOVE = 20_000_000_000
# First and last microsecond of years 1 to 9999, UTC.
MIN_MICROS = -62_135_596_800_000_000
MAX_MICROS = 253_402_300_799_999_999

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def iso_text_normalized(s: Column) -> Column:
    """ISO-8601 text of the accepted shape rewritten to a complete form with seconds
    and an explicit zone (none means UTC), ready for a cast; null for any other text.

    Once the anchored shape check has passed, every part sits at a fixed place:
    the time's minutes end at character 16, seconds follow as ``:`` at 17, and a
    zone is either a final ``Z`` or a sign six characters from the end."""
    date_only, nothing = F.length(s) == 10, F.lit("")
    has_zone = ~date_only & (s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-"))
    # Put together from its pieces: rewriting it step by step would repeat each step in the next.
    zoned = F.concat(
        F.substring(s, 1, 16),
        F.when(date_only, F.lit("T00:00")).otherwise(nothing),
        F.when(F.substring(s, 17, 1) == ":", nothing).otherwise(F.lit(":00")),
        F.substring(s, 17, 16),
        F.when(has_zone, nothing).otherwise(F.lit("Z")),
    )
    return F.when(s.rlike(ISO_TIMESTAMP_TEXT), zoned)


def iso_text_to_timestamp(s: Column) -> Column:
    """ISO-8601 text to a UTC instant; null unless the text has the accepted shape
    and names a real date and time. Text without a zone is read as UTC."""
    return iso_text_normalized(s).try_cast("timestamp")


def without_exponent(s: Column) -> Column:
    """A decimal number as text written out without its exponent; other text as it is.

    Compute it as a column of its own: what reads it repeats it many times."""
    sign, whole, fraction, exponent = (F.regexp_extract(s, SCIENTIFIC, i) for i in range(1, 5))
    zeros = F.lit("0" * MAX_EXPONENT)
    digits, point = F.concat(zeros, whole, fraction, zeros), MAX_EXPONENT + F.length(whole) + exponent.cast("int")
    written = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(s) + 2 * MAX_EXPONENT))
    return F.when(s.rlike(SCIENTIFIC), written).otherwise(s)


def epoch_decimal(s: Column) -> Column:
    """A decimal number without exponent as a decimal; what has no room is cut off, not rounded."""
    # A cast rounds digits it has no room for; one digit stands for all of them instead.
    cut = F.regexp_replace(F.regexp_replace(s, FINE_ZEROS, "$1"), FINE_DIGITS, "$11")
    return cut.try_cast("decimal(30,15)")


def decimal_to_micros(dec: Column) -> Column:
    """Epoch seconds, or milliseconds above 2e10 in absolute value, in microseconds truncated
    toward the past; null outside years 1-9999."""
    scaled = F.when(F.abs(dec) > F.lit(EPOCH_MILLIS_ABOVE), dec * F.lit(1000)).otherwise(
        dec * F.lit(1_000_000)
    )
    micros = F.floor(scaled).try_cast("bigint")
    return F.when(micros.between(MIN_MICROS, MAX_MICROS), micros)


def epoch_text_to_micros(s: Column) -> Column:
    """The microseconds that a decimal number, with or without exponent, stands for as a time."""
    return decimal_to_micros(epoch_decimal(without_exponent(s)))


def epoch_text_to_timestamp(s: Column) -> Column:
    """A decimal number as epoch seconds (milliseconds above 2e10) as an instant."""
    return F.timestamp_micros(epoch_text_to_micros(s))


def in_supported_years(ts: Column) -> Column:
    """True for instants in years 1 to 9999."""
    return F.unix_micros(ts).between(MIN_MICROS, MAX_MICROS)


def lax_timestamp(v: Column) -> Column:
    """A VARIANT payload time as a UTC instant, null when unreadable.

    ISO-8601 text (no zone means UTC; a date alone is its midnight), or epoch
    seconds or milliseconds from a JSON number or from text holding only a
    decimal number. Instants outside years 1 to 9999 are unreadable.
    """
    kind = json_kind(v)
    s = variant_text(v)
    from_text = F.when(s.rlike(DECIMAL_TEXT), epoch_text_to_timestamp(s)).otherwise(
        iso_text_to_timestamp(s)
    )
    ts = F.when(kind == "number", epoch_text_to_timestamp(s)).when(kind == "string", from_text)
    return F.when(in_supported_years(ts), ts)


def timestamp_parts(kind: Column, text: Column, number: Column) -> tuple[Column, Column]:
    """The two ways a payload time can be read, for staged evaluation: the decimal that a
    number or numeric text spells, and normalised ISO text. ``number`` is ``text`` without
    exponent."""
    numeric = (kind == "number") | ((kind == "string") & text.rlike(DECIMAL_TEXT))
    # Numeric text does not have the shape of an ISO time.
    return F.when(numeric, epoch_decimal(number)), F.when(kind == "string", iso_text_normalized(text))


def timestamp_from_parts(micros: Column, from_iso: Column) -> Column:
    """The instant read in either way; null when neither reads."""
    return F.coalesce(
        F.timestamp_micros(micros), F.when(in_supported_years(from_iso), from_iso)
    )


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def minute_bucket(ts: Column | str) -> Column:
    """Start of the UTC minute of ``ts``; null stays null."""
    return _floor_micros(F.col(ts) if isinstance(ts, str) else ts, MICROS_PER_MINUTE)


def hour_bucket(ts: Column | str) -> Column:
    """Start of the UTC hour of ``ts``; null stays null."""
    return _floor_micros(F.col(ts) if isinstance(ts, str) else ts, MICROS_PER_HOUR)


def iso_utc_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` for the UTC instant (session zone UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def processing_time() -> Column:
    """Wall-clock time of the run, one value shared by every row of a query or
    micro-batch, as a UTC instant."""
    return F.current_timestamp()
