"""When sessions are active, and how many of them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ladle.functions.times import (
    exact_seconds,
    hour_start,
    interval,
    period_number,
    whole_seconds,
)
from ladle.operators.events import TIME
from ladle.operators.sessions import SESSION
from ladle.sources.scratch import materialise

_SECONDS_PER_HOUR = 3600


def split_into_visits(events: DataFrame, pause_seconds: int) -> DataFrame:
    """Each session's runs of events with no longer pause, numbered, with their span and size.

    No such pause fits inside a period of that length, so events are first summed per period.
    The window then sees one row per period of a session at most, however busy it is.
    """
    periods = events.groupBy(SESSION, period_number(TIME, pause_seconds)).agg(
        F.min(TIME).alias("first"),
        F.max(TIME).alias("last"),
        count("*").alias("events"),
    )
    in_order = Window.partitionBy(SESSION).orderBy("first")
    continues = col("first") - lag("last").over(in_order) <= interval(pause_seconds)
    return (
        periods.withColumn("opens_visit", when(continues, 0).otherwise(1))
        .withColumn("visit_number", F.sum("opens_visit").over(in_order))
        .groupBy(SESSION, "visit_number")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("events").alias("events"),
        )
    )


def compute_hourly_concurrency(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Per hour with activity: its sessions, the most at once and when, and the mean at once."""
    end = col("ended_at") + interval(idle_seconds)
    active = split_into_visits(events, idle_seconds).withColumn("end", end)
    first, last = (
        period_number(time, _SECONDS_PER_HOUR) for time in ("started_at", "end")
    )
    hour = hour_start("started_at") + col("step") * interval(_SECONDS_PER_HOUR)
    stays = materialise(
        active.withColumn("step", explode(sequence(lit(0), last - first)))
        .select(
            SESSION,
            hour.alias("hour_start"),
            greatest("started_at", hour).alias("enters"),
            least("end", hour + interval(_SECONDS_PER_HOUR)).alias("leaves"),
        )
        .filter(col("enters") < col("leaves"))
    )
    seconds = F.sum(exact_seconds("leaves") - exact_seconds("enters")).cast("double")
    totals = stays.groupBy("hour_start").agg(
        count_distinct(SESSION).alias("sessions"),
        (seconds / _SECONDS_PER_HOUR).alias("mean_sessions"),
    )
    return totals.join(_compute_peak_concurrency(stays), "hour_start").select(
        "hour_start", "sessions", "peak_sessions", "peak_at", "mean_sessions"
    )


def _compute_peak_concurrency(stays: DataFrame) -> DataFrame:
    """A sweep over entries and exits, second by second first, so that no task sorts an hour."""
    changes = (
        stays.selectExpr(
            "hour_start", "stack(2, enters, 1, leaves, -1) AS (at, change)"
        )
        .groupBy("hour_start", whole_seconds("at").alias("second"), "at")
        .agg(F.sum("change").alias("change"))
    )
    rise = F.sum("change").over(
        Window.partitionBy("hour_start", "second").orderBy("at")
    )
    through = F.sum("change").over(Window.partitionBy("hour_start").orderBy("second"))
    highest = F.min(struct(-col("level"), "at", "level"))
    return (
        changes.withColumn("level", rise)
        .groupBy("hour_start", "second")
        .agg(
            F.sum("change").alias("change"),
            highest["at"].alias("at"),
            F.max("level").alias("rise"),
        )
        .withColumn("level", through - col("change") + col("rise"))
        .groupBy("hour_start")
        .agg(F.max("level").alias("peak_sessions"), highest["at"].alias("peak_at"))
    )
