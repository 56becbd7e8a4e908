"""Array helpers and order-aware aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from opsight.functions.text import ColumnOrName, column

_SCAN_CHUNK_SIZE = 256


def or_empty(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def find_first(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def deduplicate_by_name(entries: ColumnOrName) -> Column:
    """Deduplicate catalog structs by `name`, keeping the first and dropping unnamed entries."""
    names = column(entries)["name"]
    all_unique = size(array_distinct(names)) == size(names)
    deduped = F.filter(
        entries, lambda entry, i: array_position(names, entry["name"]) == i + 1
    )
    unique_entries = when(all_unique, column(entries)).otherwise(deduped)
    return or_empty(F.filter(unique_entries, lambda entry: entry["name"] != ""))


def collect_in_order(
    value: ColumnOrName, order_by: str, where: Column | None = None
) -> Column:
    """Aggregate values, including nulls, from rows matching `where`, sorted by `order_by`.

    Intended for fragments of one logical value, such as the lines of a statement.
    """
    entry = struct(col(order_by).alias("order"), column(value).alias("value"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def join_in_order(
    text: ColumnOrName,
    order_by: str,
    separator: str = "\n",
    where: Column | None = None,
) -> Column:
    """Aggregate strings with `collect_in_order` and concatenate them with `separator`."""
    return array_join(collect_in_order(text, order_by, where), separator)


def scan_left(
    items: ColumnOrName, initial: Column, update: Callable[[Column, Column], Column]
) -> Column:
    """Return the state after each element of a non-empty array, using `update(state, element)`.

    Appending copies the array, so states are accumulated in small chunks and flattened at the end.
    """

    def append_state(states: Column, item: Column) -> Column:
        return concat(states, array(update(element_at(states, -1), item)))

    def append_chunk(chunks: Column, start: Column) -> Column:
        last_state = array(element_at(element_at(chunks, -1), -1))
        states = aggregate(
            F.slice(items, start, _SCAN_CHUNK_SIZE), last_state, append_state
        )
        return concat(chunks, array(F.slice(states, 2, _SCAN_CHUNK_SIZE)))

    chunk_starts = sequence(lit(1), size(items), lit(_SCAN_CHUNK_SIZE))
    states = flatten(aggregate(chunk_starts, array(array(initial)), append_chunk))
    return F.slice(states, 2, size(items))
