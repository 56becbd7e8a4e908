"""Skew-tolerant window functions over ordered groups.

A Spark window shuffles a whole group into one task, and a single log file, series or instance may
account for much of a table. `OrderedGroups` therefore counts rows per group first. Groups that fit
in a task use a regular window. A *hot* (skewed) group is range partitioned into blocks by its sort
key; windows run within each block, and one partial aggregate per block propagates values to the
other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from opsight.functions.numbers import floor_div
from opsight.functions.text import ColumnOrName, column
from opsight.session import materialize, get_shuffle_partitions

# A group is hot if its row count exceeds both this threshold and the average per shuffle partition.
HOT_KEY_MIN_ROWS = 50_000
# Session config key that overrides both conditions with a fixed row threshold, and the maximum
# number of groups (largest first) treated as hot when it is set.
HOT_ROWS_SETTING = "spark.opsight.hotGroupRows"
HOT_GROUPS_BY_SETTING = 1_000

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class WindowMeasure:
    """A running aggregate over the preceding rows, or the following rows if `backward`.

    `merge` combines the aggregate within a row's block with the one carried from other blocks.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False

    @property
    def reads_backward(self) -> bool:
        """Whether `evaluate` requires a descending sort."""
        return self.backward

    def summarize(self, order: Column) -> Column:
        """Return the partial aggregate for a whole block."""
        return self.fold(self.value)

    def evaluate(
        self, asc_window: WindowSpec, desc_window: WindowSpec, carried: Column
    ) -> Column:
        """Compute each row's result from its own block and the value carried from other blocks."""
        window = desc_window if self.backward else asc_window
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.merge(self.fold(self.value).over(frame), carried)


class _NearestNonNullMeasure(WindowMeasure):
    def summarize(self, order: Column) -> Column:
        agg_func = min_by if self.backward else max_by
        return agg_func(self.value, when(self.value.isNotNull(), order))


class _OffsetMeasure(_NearestNonNullMeasure):
    reads_backward = False

    def evaluate(
        self, asc_window: WindowSpec, desc_window: WindowSpec, carried: Column
    ) -> Column:
        offset_func = F.lead if self.backward else F.lag
        return self.merge(offset_func(self.value).over(asc_window), carried)["value"]


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _add_null_safe(local: Column, carried: Column) -> Column:
    return coalesce(local, lit(0)) + coalesce(carried, lit(0))


def last_seen(value: ColumnOrName, *, inclusive: bool = True) -> WindowMeasure:
    """Return the nearest non-null value at or before the current row (forward fill)."""
    return _NearestNonNullMeasure(column(value), _last_non_null, coalesce, inclusive)


def next_non_null(value: ColumnOrName, *, inclusive: bool = True) -> WindowMeasure:
    """Return the nearest non-null value at or after the current row (backward fill)."""
    return _NearestNonNullMeasure(
        column(value), _last_non_null, coalesce, inclusive, backward=True
    )


def lag(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value, even if it is null."""
    return _OffsetMeasure(
        struct(column(value).alias("value")), _last_non_null, coalesce
    )


def lead(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value, even if it is null."""
    return replace(lag(value), backward=True)


def running_sum(value: ColumnOrName, *, backward: bool = False) -> WindowMeasure:
    """Return the cumulative sum including the current row, treating nulls as 0."""
    return WindowMeasure(column(value), F.sum, _add_null_safe, backward=backward)


def running_max(value: ColumnOrName, *, inclusive: bool = True) -> WindowMeasure:
    """Return the cumulative maximum."""
    return WindowMeasure(column(value), F.max, greatest, inclusive)


def running_min(
    value: ColumnOrName, *, inclusive: bool = True, backward: bool = False
) -> WindowMeasure:
    """Return the cumulative minimum."""
    return WindowMeasure(column(value), F.min, least, inclusive, backward)


def position(*, backward: bool = False) -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1), backward=backward)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys (`by`), ascending sort keys (`order`) and a hot key predicate (`is_hot`)."""

    by: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect hot keys by eagerly counting rows per group, reading only the key columns.

        The result can be reused for any DataFrame derived from `rows` without adding rows, so it is
        cheapest to count at the source, before any parsing or joins.
        """
        spark = rows.sparkSession
        key_hash = xxhash64(lit(0), *by)
        num_partitions = get_shuffle_partitions(spark)
        fixed_threshold = spark.conf.get(HOT_ROWS_SETTING, None)
        sizes = rows.groupBy(key_hash.alias("key")).agg(count("*").alias("size"))
        sizes = sizes.observe(metrics := Observation(), F.sum("size").alias("rows"))
        candidates = sizes.filter(
            col("size") > int(fixed_threshold or HOT_KEY_MIN_ROWS)
        )
        # Fewer than `num_partitions` groups can exceed the partition average, so none is missed.
        max_hot_keys = HOT_GROUPS_BY_SETTING if fixed_threshold else num_partitions
        top_groups = candidates.orderBy(desc("size")).take(max_hot_keys)
        avg_partition_rows = (
            metrics.get["rows"] // num_partitions
            if top_groups and not fixed_threshold
            else 0
        )
        hot_keys = [
            group.key for group in top_groups if group.size > avg_partition_rows
        ]
        return cls(by, order, key_hash.isin(hot_keys) if hot_keys else None)

    def split_by(self, *columns: str) -> OrderedGroups:
        """Add grouping columns. All subgroups of a hot group are treated as hot."""
        return replace(self, by=[*self.by, *columns])

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column per measure. Rows in a group that tie on `order` are deduplicated first."""
        if self.is_hot is None:
            backward = all(measure.reads_backward for measure in measures.values())
            return self._evaluate(
                self._without_copies(rows, backward), rows.columns, measures, {}
            )
        non_skewed = replace(self, is_hot=None).scan(
            rows.filter(~self.is_hot), **measures
        )
        return non_skewed.unionByName(
            self._scan_in_blocks(rows.filter(self.is_hot), measures)
        )

    def _window(self, backward: bool) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(
            *map(desc if backward else asc, self.order)
        )

    def _without_copies(self, rows: DataFrame, backward: bool) -> DataFrame:
        """Deduplicate by comparing adjacent rows, reusing the sort that the measures require."""
        sort_key = struct(*self.order)
        is_duplicate = F.lag(sort_key).over(self._window(backward)).eqNullSafe(sort_key)
        return rows.withColumn("_is_copy", is_duplicate).filter(~col("_is_copy"))

    def _scan_in_blocks(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        # Range boundaries come from sampling, so checkpoint to keep the block ids stable on reuse.
        partitioned = rows.distinct().repartitionByRange(
            num_partitions, *self.by, *self.order
        )
        blocks = materialize(
            partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())
        )
        # At most two rows per block are broadcast: only its first and last groups can span blocks.
        carried = broadcast(self._hand_on(blocks, measures))
        join_condition = struct(*self.by, _BLOCK_COLUMN) == col("_receiver")
        joined = blocks.repartitionById(num_partitions, _BLOCK_COLUMN).join(
            carried, join_condition, "left"
        )
        carried_cols = {name: col("_carried")[name] for name in measures}
        return self.split_by(_BLOCK_COLUMN)._evaluate(
            joined, rows.columns, measures, carried_cols
        )

    def _hand_on(
        self, blocks: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """For each block of a multi-block group, aggregate the preceding or following blocks."""
        sort_key = struct(*self.order)
        window = Window.partitionBy(*self.by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        preceding = frame.orderBy(_BLOCK_COLUMN)
        following = frame.orderBy(desc(_BLOCK_COLUMN))
        carried = [
            measure.fold(col(name))
            .over(following if measure.backward else preceding)
            .alias(name)
            for name, measure in measures.items()
        ]
        return (
            blocks.groupBy(*self.by, _BLOCK_COLUMN)
            .agg(
                *(
                    measure.summarize(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .withColumns(
                {"_carried": struct(*carried), "_blocks": count("*").over(window)}
            )
            .filter(col("_blocks") > 1)
            .select(struct(*self.by, _BLOCK_COLUMN).alias("_receiver"), "_carried")
        )

    def _evaluate(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        measures: Mapping[str, WindowMeasure],
        carried: Mapping[str, Column],
    ) -> DataFrame:
        asc_window = self._window(backward=False)
        desc_window = self._window(backward=True)
        measure_cols = [
            measure.evaluate(
                asc_window, desc_window, carried.get(name, lit(None))
            ).alias(name)
            for name, measure in measures.items()
        ]
        return rows.select(
            *(name for name in columns if name not in measures), *measure_cols
        )


def scan(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Detect hot keys and run `OrderedGroups.scan`. Use when `rows` is cheap to count."""
    return OrderedGroups.of(rows, by, order).scan(rows, **measures)


def with_rank(
    rows: DataFrame, output_col: str, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based rank by ascending `order`, which must be unique within each group."""
    keyed = materialize(rows.withColumn("_order", struct(*order)))
    ranked = scan(keyed, by, ["_order"], _rank=position())
    return ranked.select(*rows.columns, col("_rank").cast("int").alias(output_col))


def with_trailing_sum(
    rows: DataFrame,
    output_col: str,
    by: Sequence[str],
    index_col: str,
    value: str,
    lookback: int,
) -> DataFrame:
    """Add the sum of `value` over the `lookback` rows preceding each row.

    `index_col` must number each group's rows consecutively and is used to split them into blocks.
    The last rows of each block are replicated into the next so that every window frame is complete.
    """
    block_size = max(
        lookback,
        int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, None) or HOT_KEY_MIN_ROWS),
    )
    source_block = floor_div(index_col, block_size)
    last_block = floor_div(col(index_col) + lookback, block_size)
    window = (
        Window.partitionBy(*by, _BLOCK_COLUMN)
        .orderBy(index_col)
        .rowsBetween(-lookback, -1)
    )
    return (
        rows.withColumn(_BLOCK_COLUMN, explode(sequence(source_block, last_block)))
        .withColumn(output_col, F.sum(value).over(window))
        .filter(col(_BLOCK_COLUMN) == source_block)
        .drop(_BLOCK_COLUMN)
    )
