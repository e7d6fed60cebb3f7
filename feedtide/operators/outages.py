"""Collector outage detection based on hourly post volume."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    last,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from feedtide.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
)
from feedtide.operators.rows import filter_not_null, collect_scalar, sum_if
from feedtide.workspace import checkpoint_reliably


def detect_outage_hours(
    posts: DataFrame,
    as_of: datetime | None = None,
    drop_factor: int = 4,
    min_baseline: int = 5,
) -> DataFrame:
    """Return hours below 1/``drop_factor`` of their baseline volume, for outages of any length.

    The baseline is the median for the same hour of day over the last seven days with sufficient
    coverage, so an outage never lowers it. Hours with a baseline under ``min_baseline`` are skipped
    because they are often empty by chance. Evaluation runs from the first healthy hour to ``as_of``
    or, by default, to the last healthy hour, which a few future-dated posts do not affect.
    """
    daily_counts = checkpoint_reliably(
        _with_baseline_counts(_aggregate_daily_counts(posts), drop_factor)
    )
    hour = col("hour")
    baseline = col("usual_count")
    is_eligible = baseline >= min_baseline
    is_low = drop_factor * col("posts_count") < baseline
    healthy_hours = _explode_hours(daily_counts, col("day")).where(
        is_eligible & ~is_low
    )
    first_hour, last_hour = collect_scalar(
        healthy_hours, array(F.min(hour), F.max(hour))
    )
    end_hour = to_epoch_hour(lit(as_of)) if as_of else lit(last_hour).cast("long")

    # Forward-fill each day's baseline into the following days that have no posts.
    last_day = least(col("next_day") - 1, floor(end_hour / HOURS_PER_DAY))
    filled_days = daily_counts.where(col("day") <= last_day).withColumn(
        "covered_day", explode(sequence("day", last_day))
    )
    candidate_hours = _explode_hours(filled_days, col("covered_day")).where(
        (lit(first_hour) < hour) & (hour < end_hour)
    )
    return candidate_hours.where(is_eligible & is_low).withColumn(
        "hour", from_epoch_hour(hour)
    )


def _aggregate_daily_counts(posts: DataFrame) -> DataFrame:
    """Return the post ``total`` and an array of hourly ``counts`` for each day that has posts."""
    hourly_counts = (
        filter_not_null(posts, "created_at")
        .groupBy(to_epoch_hour("created_at").alias("hour"))
        .count()
    )
    hour_of_day = pmod("hour", lit(HOURS_PER_DAY))
    counts = array(
        *[sum_if(hour_of_day == hour, "count") for hour in range(HOURS_PER_DAY)]
    )
    by_day = hourly_counts.groupBy(floor(col("hour") / HOURS_PER_DAY).alias("day"))
    return by_day.agg(F.sum("count").alias("total"), counts.alias("counts"))


def _with_baseline_counts(daily_counts: DataFrame, drop_factor: int) -> DataFrame:
    """Add the hourly baseline counts as ``usual``. Window functions run on daily aggregates.

    A day has sufficient coverage (``collected``) if it reaches 1/``drop_factor`` of the
    post-weighted median daily total. The first seven such days share the same baseline.
    """
    total = col("total")
    day_window = Window.orderBy("day")
    global_window = Window.partitionBy()
    reaches_median = 2 * F.sum(total).over(Window.orderBy(total)) >= F.sum(total).over(
        global_window
    )
    daily_volume = daily_counts.withColumn("busy", when(reaches_median, total))
    coverage = daily_volume.withColumn(
        "collected", drop_factor * total >= F.min("busy").over(global_window)
    )

    baseline_window = day_window.partitionBy("collected").rowsBetween(
        1 - DAYS_PER_WEEK, DAYS_PER_WEEK - 1
    )
    window_counts = collect_list("counts").over(baseline_window)
    baseline_weeks = coverage.withColumn(
        "week", when(col("collected"), F.slice(window_counts, 1, DAYS_PER_WEEK))
    )

    def compute_hourly_median(_: Column, hour_of_day: Column) -> Column:
        counts = sort_array(
            transform("week", lambda day_counts: day_counts[hour_of_day])
        )
        return counts[floor((size("week") - 1) / 2)]

    latest_baseline = last(
        when(col("collected"), transform("counts", compute_hourly_median)),
        ignorenulls=True,
    )
    next_day = lead("day").over(day_window).alias("next_day")
    return baseline_weeks.select(
        "day", "counts", latest_baseline.over(day_window).alias("usual"), next_day
    )


def _explode_hours(daily_counts: DataFrame, day: Column) -> DataFrame:
    hour_of_day = col("clock")
    return daily_counts.select(
        "*", posexplode("usual").alias("clock", "usual_count")
    ).select(
        (day * HOURS_PER_DAY + hour_of_day).alias("hour"),
        when(day == col("day"), col("counts")[hour_of_day])
        .otherwise(0)
        .alias("posts_count"),
        "usual_count",
    )
