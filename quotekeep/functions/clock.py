"""Time zone helpers. Load times are in the market's local time, regardless of the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
)

from quotekeep.schema import MARKET_TIME_ZONE

_EPOCH = datetime(1970, 1, 1)


def market_now() -> datetime:
    """Return the current market time as a naive datetime."""
    return datetime.now(ZoneInfo(MARKET_TIME_ZONE)).replace(tzinfo=None)


def market_time_literal(dt: datetime) -> Column:
    """Return a market time literal. Timezone-aware datetimes are converted; naive ones are used as is."""
    if dt.tzinfo:
        dt = dt.astimezone(ZoneInfo(MARKET_TIME_ZONE)).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_market_time(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in the market time zone."""
    micros = unix_micros(from_utc_timestamp(instant, MARKET_TIME_ZONE))
    return timestamp_add("MICROSECOND", micros, market_time_literal(_EPOCH))


def to_instant(market_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in the market time zone to an instant."""
    seconds = (market_time - market_time_literal(_EPOCH)).cast("decimal(20,6)")
    return to_utc_timestamp(timestamp_seconds(seconds), MARKET_TIME_ZONE)


def load_delay_days() -> Column:
    """Return the number of calendar days from a quote's trading date to its load date."""
    return datediff(col("update_ts").cast("date"), "basdt")
