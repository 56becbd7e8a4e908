"""Generate a small synthetic fleet dataset with the edge cases that the table schemas allow.

It includes nulls in every nullable column, duplicate and out-of-order rows, dangling references,
ties, cycles, gaps in line numbers, and boundary values for every threshold.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import messy_text
from tests.support.tables import utc

NOW = utc("2024-07-10 12:00:00")
KNOWN_IDS = range(1, 11)
# Instance 99 has data but no row in `instances`.
IDS = [*range(1, 9), 99]
LOGS = ["db.1", "db.000002", "db.999999", "db.1000000", "db.1000003"]
EDGE_CASE_LOGS = [*LOGS, *LOGS, "db.index", "", None]
GTID_LISTS = ["", "1-2", "0-1-{0}", "0-1-3, 1-1-{0} ,x"]


def messy_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    random = Random(seed)
    backups = _generate_backups(random)
    ingested_tables = {
        "binlog_lines": _generate_binlog_lines(random),
        "general_log_lines": _generate_general_log_lines(random),
        "tool_lines": _generate_tool_lines(random),
        "status_dumps": _generate_status_dumps(random),
        "monitor_samples": _generate_monitor_samples(random),
        "io_probes": _generate_io_probes(random),
        "file_listings": _generate_file_listings(random),
    }
    for rows in ingested_tables.values():
        rows += random.sample(rows, len(rows) // 10)
        random.shuffle(rows)
    return ingested_tables | {
        "instances": _generate_instances(random, backups),
        "backup_history": backups,
        "catalog_tables": _generate_catalog(random),
        "bookings": _generate_bookings(random),
        "change_scripts": _generate_scripts(random),
        "documents": _generate_documents(random),
        "orders": _generate_orders(random),
    }


def _maybe_null(random: Random, value, null_rate: float = 0.1):
    return None if random.random() < null_rate else value


def _random_log_coordinate(random: Random) -> dict | None:
    position = _maybe_null(random, 10 * random.randrange(16), 0.05)
    return _maybe_null(
        random,
        {"file": random.choice(EDGE_CASE_LOGS + LOGS[:2] * 4), "pos": position},
        0.05,
    )


def _generate_file_rows(
    random: Random, instance_id: int, file_name: str, lines: list[str], **extra
) -> list[dict]:
    stride = random.choice([1, 1, 1, 3])
    file_fields = {"instance_id": instance_id, "file_name": file_name, **extra}
    return [
        file_fields | {"line_no": 1 + i * stride, "line": line}
        for i, line in enumerate(lines)
    ]


def _generate_instances(random: Random, backups: list[dict]) -> list[dict]:
    def make_restore_request(instance_id: int) -> dict | None:
        candidates = [b for b in backups if b["instance_id"] == instance_id] or backups
        backup = random.choice(
            [b for b in candidates if b["level"] == 0] * 30 + candidates
        )
        dependents = [b for b in candidates if b["ref_full_backup"] == backup["uuid"]]
        last_event_time = (
            random.choice([backup, *dependents, random.choice(candidates)])[
                "binlog_last_ts"
            ]
            or NOW
        )
        target_time = last_event_time + timedelta(
            seconds=random.choice([-5, 0, 1, 1, 90000])
        )
        restore_points = [
            f"{target_time:%Y-%m-%d %H:%M:%S}",
            f"{target_time:%Y-%m-%dT%H:%M:%S}",
            None,
            *[f"{random.choice(LOGS)}:{random.choice([9, 10, 100])}"] * 2,
            f"2024-07-{random.choice(['09 20', '10 01', '10 05'])}:00:00",
            random.choice(
                ["", "db:1", "db.1:x", "2024-02-30 00:00:00", f"{LOGS[2]}:10"]
            ),
        ]
        request = {
            "backup_id": _maybe_null(random, backup["uuid"], 0.03),
            "point": random.choice(restore_points),
        }
        return _maybe_null(random, request, 0.03)

    tracked_tables = ["SHOP.members", "shop.bookings", "shop.bookings", None]
    return [
        {
            "instance_id": i,
            "host_name": f"db{i}.example",
            "cluster_id": i % 2,
            "server_id": str(i),
            "source_id": _maybe_null(random, random.choice([*IDS, 1, 2]), 0.15),
            "uploaded_log_file": _maybe_null(
                random, random.choice(EDGE_CASE_LOGS), 0.5
            ),
            "tracked_tables": _maybe_null(random, random.sample(tracked_tables, 3)),
            "auto_increment_step": random.choice([1, 10]),
            "snapshot_log": _random_log_coordinate(random),
            "archived_booking_id": _maybe_null(random, random.randrange(3, 9)),
            "active_runtime_id": _maybe_null(random, 1, 0.3),
            "restore_requests": _maybe_null(
                random, [make_restore_request(i) for _ in range(30)]
            ),
        }
        for i in KNOWN_IDS
    ]


def _generate_backups(random: Random) -> list[dict]:
    rows = []
    for instance_id in IDS:
        full_backup_ids = [None, "", "unknown"]
        ages = [*range(0, 140, 7), *range(3, 140, 7), 0, 1, 6, 15]
        for age in sorted(random.choices(ages, k=45))[::-1]:
            start = NOW - timedelta(days=age, hours=random.choice([0, 0, 12]))
            level = random.choice([0, 1, 1, 1, 2, 3, 3, 3, 3, 4])
            tools = (
                ["binlogs"] * 4 + ["reset-binlogs"]
                if level == 3
                else ["mariabackup"] * 5
            )
            sizes = [0, 1024767, 1024768, 5 * 1024 + 128, 2**30, 2**30 + 1, 2**62]
            nullable_fields = {
                "runtime_id": random.randrange(3),
                "end_time": start
                + timedelta(seconds=random.choice([-0.5, 0, 1.5, 276, 90000])),
                "bulocation": f"/backup/{len(rows)}",
                "logfile": f"/backup/{random.randrange(6)}/run +%.log",
                "status": random.choice([0] * 8 + [1]),
                "compressor": random.choice(["cat", "gzip", ""]),
                "encryptor": random.choice(["cat", "cipher", ""]),
                "server_version": "10.6.99-made-up-build-log"[
                    : random.choice([20, 21, 25])
                ],
                "backup_size": random.choice(sizes),
                "datadir_size": random.choice(sizes),
                "ref_full_backup": random.choice(
                    [full_backup_ids[-1]] * 9 + [random.choice(full_backup_ids)]
                ),
                "dumplist": "shop",
                "binlog_file": random.choice(EDGE_CASE_LOGS),
                "binlog_position": random.choice(["9", "10", "10", "100", "", "x"]),
                "binlog_first": random.choice(EDGE_CASE_LOGS),
                "binlog_last": random.choice(EDGE_CASE_LOGS),
                "binlog_last_ts": start
                + timedelta(seconds=random.choice([0, 1, 100000])),
                "gtid_binlog_pos": random.choice(GTID_LISTS).format(
                    random.randrange(30)
                ),
            }
            uuid = f"{random.randrange(16):x}-{len(rows)}"
            if level == 0:
                full_backup_ids.append(uuid)
                nullable_fields["ref_full_backup"] = _maybe_null(
                    random, nullable_fields["ref_full_backup"], 0.9
                )
            row = {
                "uuid": uuid,
                "instance_id": instance_id,
                "level": level,
                "start_time": start,
            }
            row["backup_tool"] = random.choice([*tools, "xtrabackup"])
            rows.append(
                row
                | {
                    name: _maybe_null(random, v, 0.07)
                    for name, v in nullable_fields.items()
                }
            )
    return rows


def _generate_binlog_lines(random: Random) -> list[dict]:
    rows = []
    for i in IDS[:5] + IDS[-1:]:
        for file_index, name in enumerate(["unnumbered", *LOGS]):
            hours = 3 * file_index - random.choice([0, 0, 4])
            start_time = utc("2024-07-09 17:00:00") + timedelta(hours=hours)
            lines = messy_text.binlog(
                random, str(i), start_time, 5 * file_index + random.randrange(3)
            )
            rows += _generate_file_rows(random, i, name, lines)
    return rows


def _generate_general_log_lines(random: Random) -> list[dict]:
    files = [
        (i, name)
        for i in (1, 2, 3, 99)
        for name in ("general.1.log", "général 2+%.log")
    ]
    logs = [
        _generate_file_rows(random, i, name, messy_text.general_log(random))
        for i, name in files
    ]
    return [row for log in logs for row in log]


def _generate_tool_lines(random: Random) -> list[dict]:
    messages = [
        "240705 00:27:00 tool: copying",
        "240705 00:28:00 tool: completed OK!",
        "completed OK",
        "241305 00:28:00 tool: completed OK!",
        "binlog position: filename 'db.7', position '81'",
        "binlog position: filename 'db.8', position '9'",
        "",
        "",
        "",
        "BACKUP STAGE START: Lock wait timeout exceeded",
    ]
    rows = []
    for i in IDS:
        for name in ("shop.sql", "crm.sql"):
            rows += _generate_file_rows(
                random, i, name, messy_text.schema_dump(random), kind="dump"
            )
        for name in ("current.sql", "wanted.sql"):
            rows += _generate_file_rows(
                random, i, name, messy_text.grant_listing(random), kind="grants"
            )
        for log_index in range(5):
            lines = random.choices(messages, k=random.randrange(16))
            rows += _generate_file_rows(
                random, i, f"/backup/{log_index}/run +%.log", lines, kind="backup_log"
            )
    return rows


def _generate_timestamps(
    random: Random, count: int, intervals_secs: list[float]
) -> list[datetime]:
    timestamps = [NOW - timedelta(hours=3, seconds=20)]
    for _ in range(count):
        timestamps.append(
            timestamps[-1] + timedelta(seconds=random.choice(intervals_secs))
        )
    return timestamps[1:]


def _generate_status_dumps(random: Random) -> list[dict]:
    return [
        {
            "instance_id": i,
            "sampled_at": timestamp,
            "body": messy_text.status_dump(random),
        }
        for i in (1, 2, 99)
        for timestamp in _generate_timestamps(random, 20, [10, 10.25, 3000])
    ]


def _generate_monitor_samples(random: Random) -> list[dict]:
    rows = []

    def add_series(
        instance_id: int, probe: str, run_id: int, timestamps: list[datetime], sampler
    ) -> None:
        key = {"instance_id": instance_id, "probe": probe, "run_id": run_id}
        for timestamp in timestamps:
            values = {
                name: _maybe_null(random, value, 0.04)
                for name, value in sampler().items()
            }
            rows.append(key | {"sampled_at": timestamp} | values)

    def make_counter(increments: list[int], ceilings: list[int]):
        reading = 0

        def sample_counter() -> dict:
            nonlocal reading
            reading = (
                0 if random.random() < 0.02 else reading + random.choice(increments)
            )
            return {"reading": reading, "ceiling_value": random.choice(ceilings)}

        return sample_counter

    def sample_replica_status() -> dict:
        coordinates = {
            name: _random_log_coordinate(random)
            for name in ("source_log", "io_log", "sql_log")
        }
        lag_secs = random.choice([479.5, 480, 480, 9000, 9000, 9000, -1.5])
        return coordinates | {"heartbeat_at": NOW - timedelta(seconds=lag_secs)}

    def sample_apply_status() -> dict:
        should_change_position = random.random() < 0.3
        position = (
            _random_log_coordinate(random)
            if should_change_position or not rows
            else rows[-1].get("sql_log")
        )
        return {"sql_log": position, "sql_running": random.random() < 0.9}

    def sample_latency() -> dict:
        common_values = [0, -1.5, 3, 600, 600.9] * 3
        return {
            "latency_secs": random.choice(
                [*common_values, 601, 9000, float("inf"), float("nan")]
            )
        }

    poll_times = _generate_timestamps(random, 30, [15, 15.5])
    for i in IDS:
        add_series(
            i,
            "replica",
            i,
            _generate_timestamps(random, random.randrange(4), [3600]),
            sample_replica_status,
        )
        add_series(
            i,
            "apply",
            i,
            _generate_timestamps(random, 60, [0.004, 0.0125, 0.3]),
            sample_apply_status,
        )
        add_series(i, "latency", i % 3, poll_times, sample_latency)
        slow_query_times = _generate_timestamps(
            random, random.choice([20, 60, 130]), random.choice([[5], [5, 20]])
        )
        add_series(
            i,
            "slow_queries",
            i,
            slow_query_times,
            make_counter([0, 1, random.randrange(2), 2], [0]),
        )
        add_series(
            i,
            "alter",
            i,
            _generate_timestamps(random, 15, [60]),
            make_counter([0, 7, 30, -1], [200] * 9 + [0]),
        )
        copy_counter = make_counter(
            [0, 7, 30, -9], [random.choice([900, 2000, 2**40])] * 20 + [-1]
        )
        add_series(
            i,
            "copy",
            i,
            _generate_timestamps(random, random.choice([3, 30, 290]), [30]),
            copy_counter,
        )
        add_series(
            i,
            "connections",
            i,
            _generate_timestamps(random, 5, [60]),
            make_counter([-1, 40, 41], [0, 100, 101]),
        )
        add_series(
            i,
            "disk",
            i,
            _generate_timestamps(random, 2, [60]),
            make_counter([40, 41, 60], [100]),
        )
    return rows


def _generate_io_probes(random: Random) -> list[dict]:
    return [
        {
            "instance_id": i,
            "device": device,
            "volume_group": _maybe_null(random, group),
            "issued_at": timestamp,
            "elapsed_us": _maybe_null(random, random.randrange(max_elapsed_us + 1)),
            "size_bytes": random.choice([512, 4096]),
        }
        for i in (1, 99)
        for device, group, max_elapsed_us in [
            ("sda", "vg", 9000),
            ("sdB", "vg", 50),
            ("sdc", None, 0),
        ]
        for timestamp in _generate_timestamps(random, random.choice([3, 250]), [1])
    ]


def _generate_file_listings(random: Random) -> list[dict]:
    tables = [
        "shop/a",
        "shop/b#P#p1",
        "Shop/a",
        "mysql/x",
        "mysql_tools/x",
        "growth/growth",
        "growth/other",
        "a/b/c",
        "/x",
        "shop/",
    ]
    rows = []
    for i in IDS:
        for table in tables:
            size_mib = random.choice([0, 7, 3000])
            daily_growth_mib = random.choice([0, 0, 1.5, -60, 11])
            for age in [-1, 0, 1, 2, 3, 4, 7, 20, 30, 31, 61]:
                size_bytes = _maybe_null(
                    random, max(0, int((size_mib - age * daily_growth_mib) * 2**20) - 1)
                )
                row = {
                    "listed_on": (NOW - timedelta(days=age)).date(),
                    "size_bytes": size_bytes,
                }
                rows.append(row | {"instance_id": i, "path": f"data/{table}.ibd"})
        for name in [*LOGS, "db.index", "old/db.1"]:
            for age in random.choice([[0, 1]] * 8 + [[1]]):
                modified_at = NOW - timedelta(
                    minutes=random.choice([9, 10, 60, 61, 900, 900])
                )
                rows.append(
                    {
                        "instance_id": i,
                        "listed_on": (NOW - timedelta(days=age)).date(),
                        "path": f"logs/{name}",
                        "size_bytes": _maybe_null(random, 100),
                        "modified_at": _maybe_null(random, modified_at),
                        "content_type": random.choice(["binlog"] * 4 + ["gzip", None]),
                    }
                )
    return rows


def _generate_partitioning(random: Random) -> dict:
    function = random.choice(
        ["to_days", "TO_DAYS", "to_seconds", "unix_timestamp", "year", "abs"]
    )
    bounds = ["01-31", "02-29", "03-01", "03-20", "03-25", "05-31", "07-17", "07-18"]
    days = sorted(random.sample(bounds, 4))
    partitions = []
    for number, day in enumerate(random.choice([days] * 4 + [days[::-1]]), 8):
        bound = utc(f"2024-{day} 00:00:00")
        day_number = bound.toordinal() + 365
        descriptions = {"to_seconds": day_number * 86400, "year": 2014 + number}
        description = descriptions.get(function, day_number)
        description = (
            int(bound.timestamp()) if function == "unix_timestamp" else description
        )
        name = random.choice([f"p{number}"] * 12 + ["p9", f"x{number}", None])
        partitions.append(
            {"name": name, "description": str(description), "table_rows": 1}
        )
    partitions += random.sample(
        [None, {"name": "far", "description": "9" * 18}, {"name": "no"}], 1
    )
    for name in random.choice([[], ["rest"], ["rest"], ["rest", "more"]]):
        row_count = random.choice([0, 0, 5, None])
        partitions.append(
            {"name": name, "description": "MAXVALUE", "table_rows": row_count}
        )
    invalid_specs = [
        "-3M",
        " now",
        "2024-02-30 00:00:00",
        "2024-04-01 00:00:00 Mars/Base",
        "-9999y",
        "99999999999999h",
        "9" * 20,
        "1d\n",
        "",
    ]
    add_specs = [
        "now",
        "+4w.startof",
        "1q startof",
        "36h",
        "2024-07-18 00:00:00",
        "+1y.startof",
    ]
    drop_specs = [
        "-1q.startof",
        "-4m",
        "1710892800",
        "2024-03-31 01:30:00 Europe/Lisbon",
        "-16w",
    ]
    return {
        "partition_expression": _maybe_null(random, f"{function}(`created_at`)", 0.05),
        "partition_list": _maybe_null(random, partitions),
        "partition_step": random.choice([*"hddwwmmmqy", "x", None]),
        "add_until": _maybe_null(
            random,
            random.choice([*add_specs, *add_specs, *random.sample(invalid_specs, 3)]),
        ),
        "drop_before": _maybe_null(
            random,
            random.choice([*drop_specs, *drop_specs, *random.sample(invalid_specs, 3)]),
        ),
    }


def _generate_catalog(random: Random) -> list[dict]:
    def make_column(name: str) -> dict | None:
        types = ["tinyint", "smallint", "mediumint", "int", "bigint", "text", None]
        data_type = random.choice(types)
        return {
            "name": random.choice([name] * 30 + [name.upper(), None]),
            "data_type": data_type,
            "column_type": _maybe_null(
                random, f"{data_type}{random.choice(['', ' unsigned'])}"
            ),
            "extra": _maybe_null(
                random, "auto_increment" if name == "booking_id" else ""
            ),
        }

    def make_index(name: str | None) -> dict:
        column_names = random.sample(
            [*messy_text.COLUMNS, "STATUS", "other"], random.randrange(4)
        )
        if name == "PRIMARY":
            column_names = random.choice(
                [["booking_id"], ["booking_id"], ["venue_id", "booking_id"]]
            )
        cardinalities = [
            _maybe_null(random, random.choice([1, 449, 450, 9000]))
            for _ in column_names
        ]
        return {
            "name": name,
            "is_unique": _maybe_null(
                random, name == "PRIMARY" or random.random() < 0.3
            ),
            "column_names": _maybe_null(random, column_names, 0.05),
            "cardinalities": _maybe_null(random, cardinalities),
        }

    tables = [("shop", "bookings"), ("crm", "tags")]
    tables += [(schema, f"t{n}") for n in range(5) for schema in ("billing", "x")]
    index_names = ["PRIMARY", "PRIMARY", "a", "B", "c", None]
    return [
        {
            "instance_id": i,
            "schema_name": schema,
            "table_name": table,
            "table_rows": random.choice(
                [None, 0, 6, 9999, 10000, 10000, 10000, 100000]
            ),
            "data_length": _maybe_null(random, random.choice([0, 2**27, 2**40])),
            "index_length": _maybe_null(random, 0),
            "auto_increment": random.choice([None, 1, 499, 500, 2**63 - 1]),
            "column_list": [None, *map(make_column, [*messy_text.COLUMNS, "venue_id"])],
            "index_list": _maybe_null(
                random, [*map(make_index, random.sample(index_names, 5)), None]
            ),
        }
        | _generate_partitioning(random)
        for i in IDS[:-2] + IDS[-1:]
        for schema, table in tables
    ]


def _generate_bookings(random: Random) -> list[dict]:
    days = [
        "01-05",
        "01-31",
        "02-10",
        "02-29",
        "03-01",
        "03-10",
        "03-20",
        "03-25",
        "04-30",
    ]
    days += ["05-31", "06-30", "07-08", "08-31"]
    return [
        {
            "instance_id": i,
            "booking_id": booking_id,
            "customer_id": random.choice([1, 2, 3, -4, None]),
            "venue_id": random.choice([1, 2, 120, None]) if i > 1 else None,
            "status": random.choice(["open", "paid", "Paid", None]),
            "amount": random.choice([Decimal("5.00"), Decimal("7.50"), None]),
            "note": random.choice(
                ["", "NULL", "it's; (odd), OR @v", "dir\\", "a\nb", None]
            ),
            "created_at": utc(f"2024-{random.choice([day] * 9 + days[:1])} 00:00:00"),
        }
        for i in IDS
        for booking_id, day in enumerate(days, 1)
    ]


def _generate_scripts(random: Random) -> list[dict]:
    def make_reply() -> dict | None:
        counts = {
            name: random.choice([0] * 9 + [1, None]) for name in ("errors", "warnings")
        }
        seq = _maybe_null(random, random.randrange(6))
        id_fields = {"seq": seq, "insert_id": random.choice([None, 20, 30])}
        return _maybe_null(random, counts | id_fields)

    return [
        {
            "script_id": script_id,
            "instance_id": random.choice(IDS),
            "submitted_at": NOW - timedelta(hours=random.randrange(0, 36, 4)),
            "ticket": _maybe_null(random, f"CHG-{script_id}"),
            "default_schema": random.choice(["shop"] * 8 + ["crm", None]),
            "dry_run": random.random() < 0.1,
            "commit_interval": random.choice([None, 0, -1, 1, 2, 3]),
            "script": messy_text.script(random),
            "replies": _maybe_null(
                random, [make_reply() for _ in range(random.randrange(6))]
            ),
        }
        for script_id in range(1, 401)
    ]


def _generate_documents(random: Random) -> list[dict]:
    fragments = [
        "Für",
        "fÜR",
        "fur",
        "a$$$",
        "A$$",
        "$",
        "tHe",
        "th",
        "e",
        " ",
        "İ",
        "\n",
        "🎫",
    ]
    texts = [None, "", *("".join(random.choices(fragments, k=20)) for _ in range(20))]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def _generate_orders(random: Random) -> list[dict]:
    return [
        {
            "o_orderkey": order_key,
            "o_orderstatus": random.choice(["P", "P", "p", "F", None]),
            "o_totalprice": _maybe_null(random, random.uniform(1, 1000), 0.2),
            "o_orderdate": random.choice(
                [datetime(1997, 12, 31), datetime(1998, 1, 1), None]
            ),
            "o_orderpriority": random.choice(["1-URGENT", "5-LOW", None]),
        }
        for order_key in range(60)
    ]
