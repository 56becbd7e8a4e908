"""Daily table size history, growth reports and forecasts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    desc_nulls_last,
    explode,
    left,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    split_part,
    substring_index,
    when,
)

from opsight.functions.formats import MIB
from opsight.functions.numbers import truncated_ratio, floor_div, wide
from opsight.operators.capacity.catalog import TABLE
from opsight.operators.ordered import with_rank

# Exclude the system schemas and the history table itself from the history.
SKIPPED_SCHEMAS = ("information_schema", "performance_schema", "mysql")
SKIPPED_TABLES = ("growth.growth",)

REPORT_MODES = ("size", "delta", "percent")
HORIZONS = {
    "day_1": relativedelta(days=1),
    "week_1": relativedelta(weeks=1),
    "week_2": relativedelta(weeks=2),
    "month_1": relativedelta(months=1),
    "month_2": relativedelta(months=2),
}

_DATA_FILE = r"\Adata/[^/]++/[^/]+\.ibd\z"
_MIN_SLOPE = 1e-9
_MIN_FORECAST = 1e-6


def compute_table_sizes(
    listings: DataFrame,
    skip_schemas: Sequence[str] = SKIPPED_SCHEMAS,
    skip_tables: Sequence[str] = SKIPPED_TABLES,
) -> DataFrame:
    """Compute daily data file sizes in whole MiB. `skip_tables` takes `schema.table` names."""
    path = col("path")
    file_name = substring_index("path", "/", -1)
    skipped_paths = [
        "data/{}/{}.ibd".format(*name.split(".", 1)) for name in skip_tables
    ]
    return (
        listings.filter(path.startswith("data/") & path.rlike(_DATA_FILE))
        .filter(col("size_bytes").isNotNull() & ~path.isin(skipped_paths))
        .select(
            col("listed_on").alias("sample_date"),
            "instance_id",
            split_part(path, lit("/"), lit(2)).alias("schema_name"),
            left(file_name, length(file_name) - len(".ibd")).alias("table_name"),
            floor_div("size_bytes", MIB).alias("size_mib"),
        )
        .filter(~col("schema_name").isin(list(skip_schemas)))
        .distinct()
    )


def get_comparison_dates(today: date) -> dict[str, date]:
    """Return the baseline date for each comparison column in the report."""
    return {name: today - offset for name, offset in HORIZONS.items()}


def rank_top_tables(
    history: DataFrame,
    today: date,
    modes: Sequence[str] = REPORT_MODES,
    top_n: int = 20,
) -> DataFrame:
    """Return the fleet's top tables in each report mode, compared with five baseline dates.

    The modes report the baseline `size`, the `delta` since then, or that delta as a `percent` of
    today's size. Tables are ranked by the comparison with yesterday.
    """
    if not modes or not set(modes) <= set(REPORT_MODES):
        raise ValueError(
            f"report modes must be among {REPORT_MODES}, not {tuple(modes)}"
        )
    days = {"today_mib": today} | get_comparison_dates(today)
    day = col("sample_date")
    mode = col("report_mode")

    def compute_metric(horizon: str) -> Column:
        delta = col("today_mib") - col(horizon)
        value = when(mode == "size", col(horizon)).when(mode == "delta", delta)
        return value.otherwise(truncated_ratio(delta * 100, "today_mib", 1)).cast(
            "decimal(20,1)"
        )

    # Spark applies the rank limit before the shuffle, so each task sends only its local top N rows.
    rank_window = Window.partitionBy(mode).orderBy(desc_nulls_last("day_1"), *TABLE)
    return (
        history.filter(day.isin(*days.values()))
        .groupBy(*TABLE)
        .agg(
            *(
                F.max(when(day == d, col("size_mib"))).alias(name)
                for name, d in days.items()
            )
        )
        .filter(col("today_mib").isNotNull())
        .withColumn("report_mode", explode(lit(sorted(set(modes)))))
        .withColumns({horizon: compute_metric(horizon) for horizon in HORIZONS})
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(mode, "rank_no", *TABLE, *days)
    )


def format_report_lines(
    report: DataFrame, missing_horizons: Collection[str]
) -> DataFrame:
    """Format a report as tab-separated lines, with N/A for horizons that have no samples."""
    unit = when(col("report_mode") == "percent", "%").otherwise("")

    def format_cell(horizon: str) -> Column:
        value = coalesce(concat(col(horizon).cast("string"), unit), lit("NULL"))
        return lit("N/A") if horizon in missing_horizons else value

    header = "\t".join([*TABLE, "today_mib", *HORIZONS])
    row = concat_ws("\t", *TABLE, "today_mib", *map(format_cell, HORIZONS))
    line = concat_ws("\n", when(col("rank_no") == 1, header), row)
    return report.select("report_mode", "rank_no", line.alias("line"))


def schema_growth(history: DataFrame, today: date) -> DataFrame:
    """Rank schemas by fleet-wide growth between their first and last samples in the past month."""
    growth = (
        history.filter(col("sample_date").between(today - HORIZONS["month_1"], today))
        .groupBy("schema_name", "sample_date")
        .agg(F.sum("size_mib").alias("size_mib"))
        .groupBy("schema_name")
        .agg(
            F.min("sample_date").alias("first_date"),
            F.max("sample_date").alias("last_date"),
            min_by("size_mib", "sample_date").alias("first_mib"),
            max_by("size_mib", "sample_date").alias("last_mib"),
        )
        .withColumn("growth_mib", col("last_mib") - col("first_mib"))
    )
    return with_rank(growth, "rank_no", [], [-col("growth_mib"), "schema_name"])


def forecast_table_sizes(
    history: DataFrame, today: date, days_ahead: int = 30, min_samples: int = 7
) -> DataFrame:
    """Fit a least-squares trend to each table sampled today and forecast its size `days_ahead`.

    The sums are integers, so the fit is exact until the final division.
    """
    x, y = col("day"), wide("size_mib")
    sums = (
        history.filter(col("sample_date") <= today)
        .withColumn("day", datediff("sample_date", lit(today)).cast("bigint"))
        .groupBy(*TABLE)
        .agg(
            count("*").alias("samples"),
            F.max(x).alias("last_day"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
        .filter((col("last_day") == 0) & (col("samples") >= max(min_samples, 2)))
    )
    n = wide("samples")
    scaled_variance = n * wide("xx") - wide("x") * wide("x")
    scaled_covariance = n * wide("xy") - wide("x") * wide("y")
    scaled_forecast = wide("y") * scaled_variance + scaled_covariance * (
        n * days_ahead - wide("x")
    )
    slope = scaled_covariance.cast("double") / scaled_variance.cast("double")
    forecast = scaled_forecast.cast("double") / (n * scaled_variance).cast("double")
    return sums.select(
        *TABLE,
        "samples",
        when(F.abs(slope) >= _MIN_SLOPE, slope).otherwise(0.0).alias("mib_per_day"),
        when(forecast >= _MIN_FORECAST, forecast).otherwise(0.0).alias("forecast_mib"),
    )
