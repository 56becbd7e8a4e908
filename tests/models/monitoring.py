"""Sequential reference models for monitoring time series and the replication topology."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

from tests.models import catalog, common, partitions


def buffer_warm_detection(tables):
    for key, samples in common.series(tables, "slow_queries").items():
        samples, streak, outcome = (
            [s for s in samples if s.reading is not None],
            0,
            "unfinished",
        )
        for count, sample in enumerate(samples, 1):
            if count >= 38 and (previous_reading := samples[count - 2].reading) > 0:
                streak = streak + 1 if sample.reading <= previous_reading else 0
            if sample.sampled_at - samples[0].sampled_at > timedelta(seconds=600):
                outcome = "timeout"
            elif streak == 3:
                outcome = "warm"
            if outcome != "unfinished" or count == len(samples):
                yield *key, outcome, count, sample.sampled_at
                break


def online_copy_eta(tables):
    for key, samples in common.series(tables, "copy").items():
        previous_ppm, deltas = 0, []
        for sample in samples:
            if (
                sample.reading is None
                or sample.reading < 0
                or (sample.ceiling_value or 0) <= 0
            ):
                continue
            ppm = 10**6 * sample.reading // sample.ceiling_value
            eta = None
            eta_text = "estimating"
            if previous_ppm > 0:
                window = deltas[-120:]
                rate = (
                    common.divide_truncated(sum(window), len(window), 4)
                    if window
                    else 0
                )
                if rate > 0:
                    eta = max(0, (10**6 - ppm) // Fraction(2 * rate))
                    eta_text = f"{eta // 1440}d{eta // 60 % 24:02}h{eta % 60:02}m"
                deltas.append(ppm - previous_ppm)
            previous_ppm = ppm
            yield *key, sample.sampled_at, ppm, eta, eta_text


def alter_progress_eta(tables):
    for key, samples in common.series(tables, "alter").items():
        previous_reading = None
        for sample in samples:
            reading = sample.reading
            total = sample.ceiling_value
            if reading is None or reading < 0 or (total or 0) <= 0:
                continue
            delta = None if previous_reading is None else reading - previous_reading
            eta = None
            if previous_reading and delta > 0 and total > reading:
                eta = common.divide_truncated(total - reading, delta, 2) * 60
            previous_reading = reading
            yield *key, sample.sampled_at, common.divide_truncated(
                100 * reading, total, 2
            ), delta, eta


def schema_change_throttle(tables):
    latencies_by_poll = defaultdict(list)
    paused_runs = set()
    for sample in tables["monitor_samples"]:
        latency = sample.latency_secs
        if sample.probe == "latency" and latency is not None and math.isfinite(latency):
            latencies_by_poll[sample.run_id, sample.sampled_at].append(int(latency))
    for (run_id, sampled_at), latencies in sorted(latencies_by_poll.items()):
        if max(latencies) > 600:
            yield run_id, sampled_at, max(latencies), "paused", (
                None if run_id in paused_runs else "stop"
            )
            paused_runs.add(run_id)
        elif run_id in paused_runs:
            yield run_id, sampled_at, max(latencies), "resumed", "continue"
            paused_runs.remove(run_id)
        else:
            yield run_id, sampled_at, max(latencies), "running", None


def heartbeat_staleness(tables):
    samples = common.group(tables["monitor_samples"], "instance_id", "probe")
    for replica_id in (
        row.instance_id for row in tables["instances"] if row.source_id is not None
    ):
        heartbeats = [sample.heartbeat_at for sample in samples[replica_id, "replica"]]
        last_heartbeat = max(filter(None, heartbeats), default=None)
        lag_secs = last_heartbeat and int((common.NOW - last_heartbeat).total_seconds())
        yield replica_id, last_heartbeat, lag_secs, last_heartbeat is None or lag_secs >= 480


def connection_limit_check(tables):
    for sample in sum(common.series(tables, "connections").values(), []):
        used, limit = sample.reading, sample.ceiling_value
        key = sample.instance_id, sample.sampled_at
        if used is None or (limit or 0) <= 0:
            yield *key, None, None, "UNKNOWN", 3
        else:
            status_code = 2 if used >= limit else int(used >= limit * 80 // 100)
            status = ["OK", "WARNING", "CRITICAL"][status_code]
            yield *key, limit * 80 // 100, int(
                common.divide_truncated(100 * used, limit)
            ), status, status_code


def stream_change_progress(tables):
    for instance_id, run_id, sampled_at, progress_pct, _, eta in alter_progress_eta(
        tables
    ):
        yield instance_id, "alter", run_id, sampled_at, progress_pct, eta
    for instance_id, run_id, sampled_at, ppm, eta, _ in online_copy_eta(tables):
        yield instance_id, "copy", run_id, sampled_at, common.divide_truncated(
            ppm, 10000, 2
        ), eta and eta * 60


def stream_throttle_signals(tables):
    stop_times = {}
    for run_id, sampled_at, max_latency, _, signal in schema_change_throttle(tables):
        if signal == "stop":
            stop_times[run_id] = sampled_at
            yield run_id, sampled_at, signal, max_latency, None
        elif signal:
            yield run_id, sampled_at, signal, max_latency, int(
                (sampled_at - stop_times[run_id]).total_seconds()
            )


def get_completed_requests(tables) -> list:
    unique_requests = common.index(
        tables["io_probes"], "instance_id", "device", "issued_at"
    )
    return [
        request
        for request in unique_requests.values()
        if request.elapsed_us is not None
    ]


def stream_io_latency(tables):
    requests_by_window = defaultdict(list)
    for r in get_completed_requests(tables):
        requests_by_window[
            r.instance_id, r.device, r.issued_at.replace(second=0, microsecond=0)
        ].append(r)
    for key, requests in requests_by_window.items():
        latencies = [request.elapsed_us for request in requests]
        totals = len(latencies), sum(request.size_bytes for request in requests)
        rates = [
            1e6 * total / sum(latencies) if sum(latencies) else None for total in totals
        ]
        latency_stats = (
            min(latencies),
            statistics.fmean(latencies),
            max(latencies),
            statistics.pstdev(latencies),
        )
        yield *key, len(latencies), sum(latencies), *rates, *latency_stats


def replication_chain_roots(tables):
    sources = {row.instance_id: row.source_id for row in tables["instances"]}

    def is_in_cycle(start: int) -> bool:
        node = start
        return any((node := sources.get(node)) == start for _ in sources)

    paths = {}
    for start in sources:
        paths[start] = path = [start]
        while sources[path[-1]] in sources and not is_in_cycle(path[-1]):
            path.append(sources[path[-1]])
    downstream_counts = Counter(node for path in paths.values() for node in path[1:])
    for start, path in paths.items():
        yield start, path[-1], len(path) - 1, is_in_cycle(start), downstream_counts[
            start
        ]


def fleet_health_report(tables):
    full_backups = common.group(
        [b for b in tables["backup_history"] if b.level == 0], "instance_id"
    )

    def is_stale(backups: list) -> bool:
        end_times = [
            backup.end_time
            for backup in backups
            if backup.status == 0 and backup.end_time
        ]
        return not end_times or (
            common.NOW.date() - max(end_times).date()
        ).days not in (0, 1)

    coverage = partitions.partition_coverage_check(tables)
    headroom = catalog.integer_key_headroom(tables)
    connection_statuses = {
        row[0]: row[4] for row in sorted(connection_limit_check(tables))
    }
    findings = {
        "backup": {i for i in full_backups if is_stale(full_backups[i])},
        "replication": {row[0] for row in heartbeat_staleness(tables) if row[3]},
        "connections": {
            i
            for i in connection_statuses
            if connection_statuses[i] in ("WARNING", "CRITICAL")
        },
        "partitions": {row[0] for row in coverage if row[5] == "CRITICAL"},
        "key_range": {row[0] for row in headroom if (row[8] or 0) >= 80},
    }
    unhealthy_ids = set().union(*findings.values())
    for cluster_id, members in common.group(tables["instances"], "cluster_id").items():
        instance_ids = {member.instance_id for member in members}
        for instance_id in instance_ids:
            failed_checks = [name for name in findings if instance_id in findings[name]]
            yield instance_id, cluster_id, failed_checks, len(
                instance_ids & unhealthy_ids
            )
