"""Scalar helpers: JSON round trips, time fields and page labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_SCHEMA = "order_dow INT, order_hour_of_day INT, days_since_prior DOUBLE"
# Day names by order_dow, 0 = Sunday.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
WILL_REORDER = "✅ Will Reorder"
WONT_REORDER = "❌ Won't Reorder"


def json_fields(log: DataFrame) -> DataFrame:
    """Features to JSON text and back."""
    t = log.select("id", F.to_json("input_features").alias("features_json"))
    back = F.from_json("features_json", FEATURES_SCHEMA)
    return t.select("id", "features_json", back.order_dow.alias("order_dow"),
                    back.order_hour_of_day.alias("order_hour_of_day"),
                    back.days_since_prior.alias("days_since_prior"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a naive-UTC timestamp, microseconds included."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", origin, ts) / F.lit(1e6)


def time_fields(log: DataFrame) -> DataFrame:
    """Calendar date, ISO date text, the date a week earlier and epoch seconds."""
    d = F.to_date("created_at")
    return log.select("id", d.alias("created_date"), F.date_format(d, "yyyy-MM-dd").alias("date_text"),
                      F.date_sub(d, 7).alias("week_before"),
                      epoch_seconds(F.col("created_at")).cast("double").alias("epoch_seconds"))


def pct_text(probability: Column) -> Column:
    """probability × 100 with one decimal and '%', exact ties to even, from the 4-decimal value."""
    units = F.round(probability * 10000).cast("long")      # probability in 1/10000
    q = F.floor(units / 10).cast("long")
    r = units - q * 10
    tenths = F.when(r > 5, q + 1).when(r == 5, q + (q % 2)).otherwise(q)
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))


def day_name(dow: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), (dow + 1).cast("int"))


def display_labels(log: DataFrame) -> DataFrame:
    """Day name, decision label and percent text per log row."""
    return log.select(
        "id", day_name(F.col("input_features.order_dow")).alias("day_name"),
        F.when(F.col("prediction_result") == 1, F.lit(WILL_REORDER)).otherwise(F.lit(WONT_REORDER))
         .alias("decision_label"),
        pct_text(F.col("probability")).alias("pct_text"),
    )
