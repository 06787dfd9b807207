"""Times without a zone as literals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def naive_time(value: datetime) -> Column:
    """``value`` as TIMESTAMP_NTZ, whatever the zones of the host and the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
