"""Reference models that parse InnoDB status dumps line by line."""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from itertools import takewhile

from tests.models import common

Transaction = namedtuple(
    "Transaction",
    "instance time block id secs state locks undo thread host user query lines",
)


def _iter_dumps(tables):
    unique_dumps = common.index(tables["status_dumps"], "instance_id", "sampled_at")
    for key, dump in sorted(unique_dumps.items()):
        if dump.body:
            yield key, dump.body.split("\n")


def _blocks(lines: list[str]) -> list[list[str]]:
    blocks, current_block = [], []
    for line in lines:
        if re.match(r"---TRANSACTION [^,]+, ", line):
            blocks.append(current_block := [])
        elif line in ("-" * 8, "-" * 28):
            current_block = []
        current_block.append(line)
    return blocks


def _find_first_match(lines: list[str], pattern: str) -> re.Match | None:
    return next(filter(None, (re.search(pattern, line) for line in lines)), None)


def _parse_client(tokens: list[str]) -> tuple:
    first_token = tokens[0] if tokens else ""
    if first_token in ("Waiting", "closing") or "_rows_log_event" in first_token:
        return None, "SQL_thread"
    if first_token in ("thread", "event_scheduler"):
        return None, first_token.replace("thread", "system user")
    return tuple(tokens[:2]) if len(tokens) > 1 else (None, None)


def _parse_thread(block: list[str]) -> tuple:
    thread_match = _find_first_match(
        block, r"^(?:MySQL|MariaDB) thread id (\d+),.*? query id \d+(.*)"
    )
    if not thread_match:
        return None, None, None, None
    end_markers = ("---", "Trx read view", "TABLE LOCK ", "RECORD LOCKS ")
    remaining_lines = block[block.index(thread_match.string) + 1 :]
    query_lines = takewhile(
        lambda line: not line.startswith(end_markers), remaining_lines
    )
    return (
        int(thread_match[1]),
        *_parse_client(thread_match[2].split()),
        "\n".join(query_lines) or None,
    )


def _parse_transactions(tables):
    for key, lines in _iter_dumps(tables):
        for block_no, block in enumerate(_blocks(lines), 1):
            header = re.match(
                r"---TRANSACTION ([^,]+), ACTIVE (?:\(PREPARED\) )?(\d+) sec", block[0]
            )
            if header:
                locks_match = _find_first_match(block, r"(\d+) row lock\(s\)")
                counts_line = locks_match.string if locks_match else ""
                undo_match = re.search(r"undo log entries (\d+)", counts_line)
                state = {"L": "WAITING", "R": "ROLLBACK"}.get(
                    counts_line[:1], "RUNNING"
                )
                counts = [
                    int(match[1]) if match else 0 for match in (locks_match, undo_match)
                ]
                fields = (
                    header[1],
                    int(header[2]),
                    state,
                    *counts,
                    *_parse_thread(block),
                )
                yield Transaction(*key, block_no, *fields, block)


def _group_transactions_by_dump(tables):
    return common.group(_parse_transactions(tables), "instance", "time").items()


def status_transaction_table(tables):
    return [transaction[:-1] for transaction in _parse_transactions(tables)]


def status_sample_counters(tables):
    labels = ["queries", "read views open", "transactions active"]
    patterns = [rf"^(\d+) {label} inside InnoDB" for label in labels]
    patterns.append(r"^History list length ?(\d*)")
    for key, lines in _iter_dumps(tables):
        counters = [
            (m := _find_first_match(lines, pattern)) and common.number(m[1])
            for pattern in patterns
        ]
        blocks = _blocks(lines)
        started_count = sum("not started" not in block[0] for block in blocks)
        yield *key, *counters, len(
            blocks
        ), started_count, "END OF INNODB MONITOR OUTPUT" in lines


def status_sample_report(tables):
    sample_counts, sample_numbers = Counter(), {}
    for key, _ in _iter_dumps(tables):
        sample_counts[key[0]] += 1
        sample_numbers[key] = sample_counts[key[0]]
    for t in _parse_transactions(tables):
        if t.query is not None and "show engine innodb status" not in t.query:
            runtime_severity = (
                "RT_CRITICAL" if t.secs >= 10 else "RT_WARNING" if t.secs >= 3 else "OK"
            )
            lock_severity = "LOCK_WARNING" if t.locks >= 1000 else "OK"
            lock_severity = "LOCK_CRITICAL" if t.locks >= 10000 else lock_severity
            lock_lines = [
                line
                for line in t.lines
                if line.startswith(("TABLE LOCK ", "RECORD LOCKS "))
            ]
            metrics = (
                t.secs,
                runtime_severity,
                t.locks,
                lock_severity if t.locks else None,
            )
            yield *t[:3], sample_numbers[
                t[:2]
            ], t.id, *metrics, t.user, t.query, "\n".join(lock_lines) or None


def transaction_monitor(tables):
    view_filters = {
        "all": lambda t: True,
        "default": lambda t: t.secs,
        "locking": lambda t: t.secs and t.locks,
        "waiting": lambda t: t.secs and t.state == "WAITING",
        "user": lambda t: t.secs and t.user in ("web_app", None),
    }

    def format_count(n: int) -> str | None:
        return (
            f"{common.divide_truncated(n, 10**6, 2)}M"
            if n >= 10**6
            else str(n) if n else None
        )

    for _, transactions in _group_transactions_by_dump(tables):
        for view, predicate in view_filters.items():
            for position, t in enumerate(
                sorted(filter(predicate, transactions), key=lambda t: -t.secs), 1
            ):
                duration = f"{t.secs // 3600}:{t.secs // 60 % 60:02}:{t.secs % 60:02}"
                display_values = duration, format_count(t.locks), format_count(t.undo)
                yield view, *t[
                    :3
                ], position, t.id, t.state, *display_values, t.thread, t.user


def kill_candidates(tables):
    long_running = [
        t for t in _parse_transactions(tables) if t.thread is not None and t.secs > 30
    ]
    for key, samples in common.group(long_running, "instance", "id", "thread").items():
        first = samples[0]
        details = first.time, first.secs, first.state, first.user, first.locks
        yield *key, *details, len({t.time for t in samples})


def lock_wait_snapshots(tables):
    for key, transactions in _group_transactions_by_dump(tables):
        wait_secs = [t.secs for t in transactions if t.state == "WAITING" and t.secs]
        if wait_secs and (max(wait_secs) >= 10 or len(wait_secs) >= 5):
            yield *key, len(wait_secs), max(wait_secs), max(wait_secs) >= 10, len(
                wait_secs
            ) >= 5


def stream_transaction_alerts(tables):
    for key, transactions in _group_transactions_by_dump(tables):
        waiters = [t for t in transactions if t.state == "WAITING" and t.secs]
        alerts = {
            "runtime": [t for t in transactions if t.secs >= 10],
            "locks": [t for t in transactions if t.locks >= 10000],
            "long_wait": [t for t in waiters if t.secs >= 10],
            "many_waits": waiters if len(waiters) >= 5 else [],
        }
        for alert, flagged in alerts.items():
            if flagged:
                most_severe = max(
                    flagged, key=lambda t: t.locks if alert == "locks" else t.secs
                )
                yield *key, alert, len(flagged), most_severe.id


def _get_lock_pages(transaction: Transaction, awaited: bool) -> list[str]:
    lines = [line for line in transaction.lines if line.endswith(" waiting") == awaited]
    pages = [re.match(r"RECORD LOCKS space id \d+ page no \d+", line) for line in lines]
    return [page[0] for page in pages if page]


def lock_wait_root_blockers(tables):
    for _, transactions in _group_transactions_by_dump(tables):
        blockers = {}
        for t in transactions:
            for page in _get_lock_pages(t, awaited=True)[:1]:
                holders = [
                    o
                    for o in transactions
                    if o is not t and page in _get_lock_pages(o, awaited=False)
                ]
                blockers[t.block] = holders[0] if holders else None
        for t in transactions:
            path = [t]
            while blockers.get(path[-1].block) and len(path) <= len(transactions):
                path.append(blockers[path[-1].block])
            if len(path) > len(transactions):
                yield *t[:4], path[1].block, "cycle", None, None, None
            elif len(path) > 1:
                yield *t[:4], path[1].block, "blocked", path[-1].block, path[
                    -1
                ].id, len(path) - 1
            elif t.block in blockers:
                yield *t[:4], None, "unknown", None, None, None


def engine_error_watch(tables):
    def is_separator(line: str) -> bool:
        return line.startswith(("-----", "====="))

    last_timestamps = {}
    for (instance_id, sampled_at), lines in _iter_dumps(tables):
        lines, sections = list(filter(None, lines)), {}
        for i, (previous_line, title, next_line) in enumerate(
            zip(lines, lines[1:], lines[2:])
        ):
            is_error_section = title in (
                "LATEST FOREIGN KEY ERROR",
                "LATEST DETECTED DEADLOCK",
            )
            if (
                is_error_section
                and is_separator(previous_line)
                and is_separator(next_line)
            ):
                if content := list(
                    takewhile(lambda line: not is_separator(line), lines[i + 3 :])
                ):
                    sections.setdefault(title, content)
        for title, content in sections.items():
            timestamp = " ".join(content[0].split()[:2])
            if last_timestamps.get((instance_id, title)) != timestamp:
                yield instance_id, title, sampled_at, timestamp, "\n".join(content[1:])
            last_timestamps[instance_id, title] = timestamp
