"""Reference models for integer key headroom and index selectivity."""

from __future__ import annotations

import re
from itertools import takewhile

from tests.models import common, dumps
from tests.models.common import COLUMNS, deduplicate_by_name

INTEGER_TYPE_BITS = {
    "tinyint": 8,
    "smallint": 16,
    "mediumint": 24,
    "int": 32,
    "bigint": 64,
}


def _get_indexed_integer_columns(table) -> list:
    indexed_columns = [
        name
        for index in deduplicate_by_name(table.index_list)
        for name in index.column_names or []
    ]
    return [
        c
        for c in deduplicate_by_name(table.column_list)
        if c.data_type in INTEGER_TYPE_BITS and c.name in indexed_columns
    ]


def _join_bookings_to_catalog(tables):
    catalog = common.catalog(tables)
    for instance_id, rows in common.get_bookings_by_instance(tables).items():
        if table := catalog.get((instance_id, "shop", "bookings")):
            yield table, list(rows.values())


def auto_increment_bump(tables):
    for key, table in common.catalog(tables).items():
        has_auto_increment = "auto_increment" in [
            column.extra for column in _get_indexed_integer_columns(table)
        ]
        if key[1] in ("shop", "billing") and has_auto_increment:
            current_value = table.auto_increment or 0
            new_value = current_value * 1002 // 1000 + 1
            yield *key, current_value, new_value, f"ALTER TABLE {key[1]}.{key[2]} AUTO_INCREMENT={new_value};"


def integer_key_headroom(tables):
    for table, rows in _join_bookings_to_catalog(tables):
        for column in [
            c for c in _get_indexed_integer_columns(table) if c.name in COLUMNS[:3]
        ]:
            is_unsigned = (column.column_type or "").endswith("unsigned")
            type_max = (
                2 ** (INTEGER_TYPE_BITS[column.data_type] - (not is_unsigned)) - 1
            )
            is_leading_column = [column.name] in [
                (i.column_names or [])[:1]
                for i in deduplicate_by_name(table.index_list)
            ]
            max_value = max(
                (row[column.name] for row in rows if row[column.name] is not None),
                default=0,
            )
            usage = (
                (max_value, common.divide_truncated(100 * max_value, type_max, 2))
                if is_leading_column
                else (None, None)
            )
            type_info = (
                column.data_type,
                is_unsigned,
                column.extra == "auto_increment",
                type_max,
            )
            yield table.instance_id, column.name, *type_info, is_leading_column, *usage


def fleet_key_headroom(tables):
    sources = {key: ("dump", rows) for key, rows in dumps.dumped_rows(tables).items()}
    for qualified_name, copy_table in {
        ("shop", "bookings"): "bookings",
        ("crm", "tags"): "customer_tags",
    }.items():
        for instance_id, rows in common.group(
            tables[copy_table], "instance_id"
        ).items():
            sources[instance_id, *qualified_name] = "copy", list(map(vars, rows))
    for key, table in common.catalog(tables).items():
        if key not in sources or key[1] in ("mysql", "information_schema"):
            continue
        source, rows = sources[key]
        for column in _get_indexed_integer_columns(table):
            is_unsigned = (column.column_type or "").endswith("unsigned")
            type_max = (
                2 ** (INTEGER_TYPE_BITS[column.data_type] - (not is_unsigned)) - 1
            )
            is_leading_column = [column.name] in [
                (i.column_names or [])[:1]
                for i in deduplicate_by_name(table.index_list)
            ]
            raw_values = [str(row.get(column.name)) for row in rows]
            max_value = max(
                (int(text) for text in raw_values if re.fullmatch(r"-?\d{1,20}", text)),
                default=0,
            )
            usage = (
                (max_value, common.divide_truncated(100 * max_value, type_max, 2))
                if is_leading_column
                else (None, None)
            )
            type_info = (
                column.data_type,
                is_unsigned,
                column.extra == "auto_increment",
                type_max,
            )
            yield *key, column.name, source, *type_info, is_leading_column, *usage


def index_selectivity(tables):
    for table, rows in _join_bookings_to_catalog(tables):
        for index in deduplicate_by_name(table.index_list):
            column_names = list(
                takewhile(lambda name: name in COLUMNS, index.column_names or [])
            )
            for prefix_length in range(1, len(column_names) + 1):
                cardinality = len(
                    {
                        tuple(row[name] for name in column_names[:prefix_length])
                        for row in rows
                    }
                )
                selectivity_pct = common.percent(cardinality, len(rows))
                is_usable = index.name == "PRIMARY" or selectivity_pct >= 5
                yield table.instance_id, index.name, prefix_length, len(
                    rows
                ), cardinality, selectivity_pct, is_usable


def auto_increment_headroom(tables):
    for key, table in common.catalog(tables).items():
        for column in (
            _get_indexed_integer_columns(table)
            if table.auto_increment is not None
            else []
        ):
            if column.extra == "auto_increment":
                is_signed = not (column.column_type or "").endswith("unsigned")
                type_max = 2 ** (INTEGER_TYPE_BITS[column.data_type] - is_signed) - 1
                last_value = max(table.auto_increment - 1, 0)
                used_pct = common.divide_truncated(100 * last_value, type_max, 2)
                yield *key, column.name, type_max, last_value, used_pct, max(
                    type_max - last_value, 0
                )
