"""Monitor views, severity levels and alerts for active transactions in engine status dumps."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from opsight.functions.formats import clock_text, count_text
from opsight.functions.text import extract, extract_all
from opsight.operators.chains import trace_to_roots
from opsight.operators.monitoring.engine_status import (
    BLOCK_KEY,
    DUMP_KEY,
    WHOLE_DUMP_BLOCK_NO,
    extract_active_blocks,
    transactions,
)
from opsight.operators.ordered import OrderedGroups, position
from opsight.session import materialize

# Inclusive thresholds for the warning and critical severity levels.
RUNTIME_WARNING_SECS = 3
RUNTIME_CRITICAL_SECS = 10
LOCK_WARNING_ROWS = 1_000
LOCK_CRITICAL_ROWS = 10_000

VIEW_FILTERS = ("all", "default", "locking", "waiting", "user")
LONG_WAIT_SECS = 10
LOCK_WAIT_COUNT_THRESHOLD = 5
KILL_LIMITS_SECS = range(30, 1_801)

_SAMPLER_STATEMENT = "show engine innodb status"
_RECORD_LOCK_PATTERN = r"(?md)^RECORD LOCKS (space id [0-9]++ page no [0-9]++)"


def view(filters: Collection[str], user: str | None = None) -> Column:
    """Build the transaction predicate for a monitor view with the given filters.

    Transactions running for less than a second are included only with `all`. Transactions with a
    null user pass the `user` filter.
    """
    if not set(filters) <= set(VIEW_FILTERS):
        raise ValueError(f"filters must be among {VIEW_FILTERS}, not {tuple(filters)}")
    predicate = lit(True) if "all" in filters else col("runtime_secs") > 0
    if "locking" in filters:
        predicate &= col("row_locks") > 0
    if "waiting" in filters:
        predicate &= col("state") == "WAITING"
    if "user" in filters:
        predicate &= col("user_name").isNull() | (col("user_name") == user)
    return predicate


def build_monitor_views(
    dumps: DataFrame, views: Mapping[str, Column], oldest_first: bool = True
) -> DataFrame:
    """Filter, rank and format each dump's transactions for each view."""
    counters = ["runtime_secs", "row_locks", "undo_entries"]
    matching_views = array_compact(
        array(*(when(predicate, name) for name, predicate in views.items()))
    )
    runtime_order = desc("runtime_secs") if oldest_first else asc("runtime_secs")
    view_window = Window.partitionBy("view_name", *DUMP_KEY).orderBy(
        runtime_order, "block_no"
    )
    return (
        transactions(dumps, ["trx_id", "state", "thread_id", "user_name", *counters])
        .withColumn("view_name", explode(matching_views))
        .select(
            "view_name",
            *BLOCK_KEY,
            row_number().over(view_window).alias("list_position"),
            "trx_id",
            "state",
            clock_text("runtime_secs").alias("runtime_text"),
            count_text("row_locks").alias("locks_text"),
            count_text("undo_entries").alias("undo_text"),
            "thread_id",
            "user_name",
        )
    )


def classify_statements(dumps: DataFrame, include_idle: bool = False) -> DataFrame:
    """Classify running statements by runtime and row locks, excluding the sampler's own query.

    With `include_idle`, transactions that are idle between statements are also included.
    """
    runtime = col("runtime_secs")
    locks = col("row_locks")
    runtime_level = (
        when(runtime >= RUNTIME_CRITICAL_SECS, "RT_CRITICAL")
        .when(runtime >= RUNTIME_WARNING_SECS, "RT_WARNING")
        .otherwise("OK")
    )
    lock_level = (
        when(locks >= LOCK_CRITICAL_ROWS, "LOCK_CRITICAL")
        .when(locks >= LOCK_WARNING_ROWS, "LOCK_WARNING")
        .when(locks > 0, "OK")
    )
    text_columns = ["user_name", "query_text", "lock_info"]
    is_dump = col("block_no") == WHOLE_DUMP_BLOCK_NO
    is_included = coalesce(
        ~col("query_text").contains(_SAMPLER_STATEMENT), lit(include_idle)
    )
    # Get both the statements and the dump keys for `sample_no` in a single pass over the bodies.
    parsed = transactions(
        dumps, ["trx_id", "runtime_secs", "row_locks", *text_columns], with_dumps=True
    )
    filtered = materialize(parsed.filter(is_dump | is_included))
    dump_keys = filtered.filter(is_dump).select(*DUMP_KEY)
    instance_groups = OrderedGroups.of(dump_keys, ["instance_id"], ["sampled_at"])
    sample_numbers = instance_groups.scan(dump_keys, sample_no=position())
    return (
        filtered.filter(~is_dump)
        .join(sample_numbers, DUMP_KEY)
        .select(
            *BLOCK_KEY,
            "sample_no",
            "trx_id",
            runtime,
            runtime_level.alias("runtime_level"),
            locks,
            lock_level.alias("lock_level"),
            *text_columns,
        )
    )


def find_kill_candidates(dumps: DataFrame, limit_secs: int) -> DataFrame:
    """Find each thread's transactions exceeding `limit_secs`, as of their first sample over it."""
    if limit_secs not in KILL_LIMITS_SECS:
        min_secs = KILL_LIMITS_SECS[0]
        max_secs = KILL_LIMITS_SECS[-1]
        raise ValueError(
            f"the kill limit must be {min_secs} to {max_secs} seconds, not {limit_secs}"
        )
    key_columns = ["instance_id", "trx_id", "thread_id"]
    detail_columns = ["runtime_secs", "state", "user_name", "row_locks"]
    snapshot = struct(col("sampled_at").alias("first_seen_at"), *detail_columns)
    return (
        transactions(dumps, [*key_columns[1:], *detail_columns])
        .filter(col("thread_id").isNotNull() & (col("runtime_secs") > limit_secs))
        .groupBy(*key_columns)
        .agg(
            min_by(snapshot, struct("sampled_at", "block_no")).alias("first"),
            count_distinct("sampled_at").alias("sightings"),
        )
        .select(*key_columns, "first.*", "sightings")
    )


def find_lock_wait_triggers(
    dumps: DataFrame,
    wait_secs: int = LONG_WAIT_SECS,
    wait_count: int = LOCK_WAIT_COUNT_THRESHOLD,
) -> DataFrame:
    """Find dumps that reach the lock wait duration or count threshold. Zero disables a threshold."""
    return (
        transactions(dumps, ["state", "runtime_secs"])
        .filter(view(["waiting"]))
        .groupBy(*DUMP_KEY)
        .agg(count("*").alias("waiting"), F.max("runtime_secs").alias("longest_secs"))
        .withColumn("by_time", lit(wait_secs > 0) & (col("longest_secs") >= wait_secs))
        .withColumn("by_count", lit(wait_count > 0) & (col("waiting") >= wait_count))
        .filter(col("by_time") | col("by_count"))
    )


def alerts(dumps: DataFrame) -> DataFrame:
    """Return one row per dump and triggered alert, with the ID of its most severe transaction."""
    runtime = col("runtime_secs")
    locks = col("row_locks")
    alert = col("alert")
    is_waiting = view(["waiting"])
    alert_rules = {
        "runtime": runtime >= RUNTIME_CRITICAL_SECS,
        "locks": locks >= LOCK_CRITICAL_ROWS,
        "long_wait": is_waiting & (runtime >= LONG_WAIT_SECS),
        "many_waits": is_waiting,
    }
    matching_alerts = array_compact(
        array(*(when(predicate, name) for name, predicate in alert_rules.items()))
    )
    severity = struct(
        when(alert == "locks", locks).otherwise(runtime), -col("block_no")
    )
    return (
        transactions(dumps, ["trx_id", "state", "runtime_secs", "row_locks"])
        .withColumn("alert", explode(matching_alerts))
        .groupBy(*DUMP_KEY, alert)
        .agg(
            count("*").alias("transactions"),
            max_by("trx_id", severity).alias("worst_trx_id"),
        )
        .filter(
            (alert != "many_waits") | (col("transactions") >= LOCK_WAIT_COUNT_THRESHOLD)
        )
    )


def find_root_blockers(dumps: DataFrame) -> DataFrame:
    """Find each waiting transaction's direct blocker and the root blocker of its wait chain.

    The direct blocker is the first other transaction holding a record lock on the requested page.
    """
    held_pages = extract_all("block", f"{_RECORD_LOCK_PATTERN}(?!.* waiting$)", 1)
    locks = materialize(
        extract_active_blocks(dumps.filter(col("body").contains(" waiting")))
        .select(
            *BLOCK_KEY,
            "trx_id",
            extract("block", f"{_RECORD_LOCK_PATTERN}.* waiting$").alias("page"),
            array_distinct(held_pages).alias("held"),
        )
        .distinct()
    )
    waits = materialize(_with_blockers(locks))
    edges = (
        locks.select(*BLOCK_KEY)
        .join(waits.select(*BLOCK_KEY, "blocker_block"), BLOCK_KEY, "left")
        .toDF(*DUMP_KEY, "node", "parent")
    )
    paths = (
        trace_to_roots(edges, DUMP_KEY)
        .toDF(*BLOCK_KEY, "root_block", "depth")
        .filter("depth > 0")
    )
    roots = locks.select(*BLOCK_KEY, "trx_id").toDF(
        *DUMP_KEY, "root_block", "root_trx_id"
    )
    outcome = (
        when(col("blocker_block").isNull(), "unknown")
        .when(col("root_block").isNull(), "cycle")
        .otherwise("blocked")
    )
    return waits.join(
        paths.join(roots, [*DUMP_KEY, "root_block"]), BLOCK_KEY, "left"
    ).select(
        *waits.columns,
        outcome.alias("outcome"),
        "root_block",
        "root_trx_id",
        col("depth").cast("int"),
    )


def _with_blockers(locks: DataFrame) -> DataFrame:
    """Return each waiting transaction with its direct blocker.

    Only a page's first two lock holders are needed, since at most one can be the waiter itself.
    """
    page_key = [*DUMP_KEY, "page"]
    holders = (
        locks.select(*BLOCK_KEY, explode("held").alias("page"))
        .groupBy(*page_key)
        .agg(F.slice(sort_array(collect_list("block_no")), 1, 2).alias("holders"))
    )
    blocker = get(array_remove("holders", col("block_no")), 0)
    return (
        locks.filter(col("page").isNotNull())
        .join(holders, page_key, "left")
        .select(*BLOCK_KEY, "trx_id", blocker.alias("blocker_block"))
    )
