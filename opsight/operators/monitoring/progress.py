"""Progress and ETA of table rebuilds and online table copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from opsight.functions.formats import eta_text
from opsight.functions.numbers import truncated_ratio, wide
from opsight.operators.joins import union_by_name
from opsight.operators.monitoring.samples import SAMPLE_KEY, group_in_time_order, probe
from opsight.operators.ordered import OrderedGroups, lag, position, with_trailing_sum
from opsight.session import materialize

REBUILD_POLL_SECS = 60
COPY_POLLS_PER_MINUTE = 2
SPEED_WINDOW = 120
PPM_SCALE = 1_000_000
PERCENT_TYPE = "decimal(24,2)"

_SPEED_SCALE = 10_000


def usable(samples: DataFrame) -> DataFrame:
    """Return samples with a non-negative reading and a positive total."""
    return samples.filter((col("reading") >= 0) & (col("ceiling_value") > 0))


def percent_done() -> Column:
    """Return `reading` as a percentage of `ceiling_value`, truncated to two decimal places."""
    return truncated_ratio(wide("reading") * 100, "ceiling_value", 2).cast(PERCENT_TYPE)


def estimate_rebuild_eta_secs() -> Column:
    """Estimate the seconds remaining, assuming each poll repeats the row delta since `previous`."""
    rows_remaining = col("ceiling_value") - col("reading")
    row_delta = col("reading") - col("previous")
    can_estimate = (col("previous") > 0) & (row_delta > 0) & (rows_remaining > 0)
    return when(
        can_estimate, truncated_ratio(rows_remaining, row_delta, 2) * REBUILD_POLL_SECS
    ).cast(PERCENT_TYPE)


def progress_ppm() -> Column:
    """Return the ratio of `reading` to `ceiling_value` in parts per million."""
    return truncated_ratio(wide("reading") * PPM_SCALE, "ceiling_value").try_cast(
        "bigint"
    )


def gain() -> Column:
    """Return the progress delta since `previous_ppm`, or null if the copy had not yet started."""
    return when(
        col("previous_ppm") > 0, wide(col("progress_ppm") - col("previous_ppm"))
    )


def estimate_copy_eta_minutes() -> Column:
    """Estimate the minutes remaining from the mean of earlier deltas, `gain_sum` / `gain_count`."""
    speed = truncated_ratio(wide("gain_sum") * _SPEED_SCALE, "gain_count")
    remaining_ppm = wide(greatest(PPM_SCALE - col("progress_ppm"), lit(0)))
    eta_minutes = truncated_ratio(
        remaining_ppm * _SPEED_SCALE, speed * COPY_POLLS_PER_MINUTE
    )
    return when(speed > 0, eta_minutes).cast("bigint")


def compute_rebuild_progress(samples: DataFrame) -> DataFrame:
    """Compute progress for each `alter` sample, with an ETA based on its latest rate."""
    polls = usable(probe(samples, "alter")).select(
        *SAMPLE_KEY, "reading", "ceiling_value"
    )
    with_previous = group_in_time_order(polls).scan(polls, previous=lag("reading"))
    return with_previous.select(
        *SAMPLE_KEY,
        percent_done().alias("percent_done"),
        (col("reading") - col("previous")).alias("rows_gained"),
        estimate_rebuild_eta_secs().alias("eta_secs"),
    )


def compute_copy_progress(
    samples: DataFrame, window_size: int = SPEED_WINDOW
) -> DataFrame:
    """Compute progress for each `copy` sample, with an ETA based on the trailing average rate."""
    polls = usable(probe(samples, "copy")).select(
        *SAMPLE_KEY, progress_ppm().alias("progress_ppm")
    )
    series = group_in_time_order(polls)
    with_deltas = series.scan(polls, previous_ppm=lag("progress_ppm")).withColumn(
        "gain", gain()
    )
    return (
        with_recent_gains(materialize(with_deltas), series, window_size)
        .withColumn("eta_minutes", estimate_copy_eta_minutes())
        .select(
            *SAMPLE_KEY,
            "progress_ppm",
            "eta_minutes",
            eta_text("eta_minutes").alias("eta_text"),
        )
    )


def with_recent_gains(
    polls: DataFrame, series: OrderedGroups, window_size: int = SPEED_WINDOW
) -> DataFrame:
    """Add `gain_sum` and `gain_count` over the preceding `window_size` non-null `gain` values.

    Both columns are null for polls with a null `gain`.
    """
    if window_size < 1:
        raise ValueError(f"a speed needs at least one gain, not {window_size}")
    deltas = series.scan(polls.dropna(subset=["gain"]), gain_no=position())
    with_sums = with_trailing_sum(
        deltas, "gain_sum", series.by, "gain_no", "gain", window_size
    )
    with_counts = with_sums.withColumn(
        "gain_count", least(col("gain_no") - 1, lit(window_size))
    )
    return union_by_name(
        with_counts.drop("gain_no"), polls.filter(col("gain").isNull())
    )
