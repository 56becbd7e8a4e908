"""Generate random logs, dumps, grants and scripts.

All text, including accounts and password hashes, is synthetic test data, and much of it is
intentionally malformed. Values are drawn from small pools so that collisions are frequent.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

TEXTS = [
    "'open'",
    "'paid'",
    "'Paid'",
    "''",
    "'NULL'",
    r"'it\'s; (odd), OR @v'",
    r"'dir\\'",
    r"'a\\nb\n\tc\%'",
    "'雲 🎫 where x<1'",
    "NULL",
]
VALUES = {
    "booking_id": [*map(str, range(1, 15)), "007"],
    "customer_id": ["1", "2", "3", "-4", "NULL"],
    "venue_id": ["1", "2", "120", "NULL"],
    "status": TEXTS[:3] + ["NULL"],
    "amount": ["5", "5.00", "7.5", "-0.25", "9999999999.99", "NULL"],
    "note": TEXTS,
    "created_at": ["'2024-03-01 00:00:00'", "'2024-07-08 10:00:00'"],
}
INVALID_LITERALS = [
    "1.234",
    "'x'",
    "99999999999999999999",
    "'2024-02-30 00:00:00'",
    "NULL",
    "f(1, (2))",
]
COLUMNS = list(VALUES)
LOGINS = ["ann@h on shop", "bo@h on ", "Access denied for x@h on y"]


def _random_value(random: Random, column: str) -> str:
    return random.choice(
        INVALID_LITERALS
        if random.random() < 0.02
        else VALUES.get(column.lower(), ["1"])
    )


def corrupt_lines(
    random: Random, lines: list[str], noise_lines: list[str], rate: float = 0.03
) -> list[str]:
    """Randomly drop or truncate lines and insert noise lines."""
    result = []
    for line in lines:
        if random.random() < rate:
            result.append(random.choice(noise_lines))
        if random.random() > rate:
            should_truncate = random.random() < rate / 3
            result.append(
                line[: random.randrange(len(line) + 1)] if should_truncate else line
            )
    return result


def binlog(
    random: Random, server_id: str, event_time: datetime, first_txn_id: int
) -> list[str]:
    lines, offset = [], 0

    def add_event(label: str, *body_lines: str) -> None:
        nonlocal offset, event_time
        event_time += timedelta(seconds=random.choice([0, 0, 0, 1, 2, -1, 900, -400]))
        event_server_id = random.choice([server_id] * 5 + ["77"])
        timestamp = f"{event_time:%y%m%d} {event_time.hour:2}:{event_time:%M:%S}"
        header = f"#{timestamp} server id {event_server_id}  end_log_pos {offset + 10} \t{label}"
        lines.extend([f"# at {offset}", header, *body_lines])
        offset += 10

    def make_row_image(header: str) -> list[str]:
        return [
            header,
            *(
                f"###   @{n}={_random_value(random, c)}"
                for n, c in enumerate(COLUMNS, 1)
            ),
        ]

    add_event("Start: binlog v 4")
    for txn_id in range(first_txn_id, first_txn_id + random.randrange(8)):
        begin_statement = random.choice(["BEGIN", "START TRANSACTION"])
        add_event(
            f"GTID 0-1-{txn_id} trans",
            f"SET TIMESTAMP={1720500000 + txn_id}/*!*/;",
            begin_statement,
        )
        for _ in range(random.randrange(1, 3)):
            table = random.choice(
                ["`shop`.`bookings`"] * 3 + ["`Shop`.`Members`", "`crm`.`tags`"]
            )
            operation = random.choice(["INSERT INTO", "UPDATE", "DELETE FROM"])
            statement = f"{operation} {table} {random.choice(['WHERE id = 1', 'where a where b', ''])}"
            add_event(
                "Rows_query", f"# {random.choice([statement, statement.lower()])}"
            )
            for _ in range(random.choice([0, 1, 1, 1, 2])):
                add_event(f"Table_map: {table} mapped to number 4")
            before_image = (
                make_row_image("### WHERE") if operation != "INSERT INTO" else []
            )
            after_image = (
                make_row_image("### SET") if operation != "DELETE FROM" else []
            )
            add_event(
                "Write_rows: table id 4",
                f"### {operation} {table}",
                *before_image,
                *after_image,
            )
        add_event(
            f"Xid = {txn_id}", random.choice(["COMMIT/*!*/;"] * 6 + ["ROLLBACK/*!*/;"])
        )
    noise_lines = [
        "",
        "###",
        "BEGIN",
        "COMMIT/*!*/;",
        "# at home",
        "# at 10",
        "### SET",
        "COMMIT/*!*/; ",
        "#240231  1:00:00 server id 1  end_log_pos 5 \tXid = 3",
        "# at 99999999999999999999",
        "#240709  1:00:00 server id 1  end_log_pos 20 \t",
        "# a\u2028b\rc",
    ]
    return corrupt_lines(random, lines, noise_lines, 0.015)


def _random_spelling(random: Random, identifier: str) -> str:
    return random.choice(
        [identifier, identifier, identifier.upper(), f"`{identifier}`"]
    )


def _random_condition(random: Random) -> str:
    def make_predicate() -> str:
        column = random.choice(
            COLUMNS + ["booking_id", "status", "status", "customer_id"]
        )
        values = [_random_value(random, column) for _ in range(random.randrange(1, 4))]
        template = random.choice([" = {0}", "={0}", " IN ({1})", " in({1})"])
        return _random_spelling(random, column) + template.format(
            values[0], ", ".join(values)
        )

    return random.choice([" AND ", "\n and "]).join(
        make_predicate() for _ in range(random.choice([1, 1, 2]))
    )


def _random_bookings_table_name(random: Random) -> str:
    return random.choice(
        ["shop.bookings", "shop.bookings", "`shop`.`bookings`", "bookings"]
    )


def plain_change(random: Random) -> str:
    if random.random() < 0.08:
        return f"delete FROM {_random_bookings_table_name(random)} WHERE {_random_condition(random)}"
    columns = random.sample(COLUMNS[1:], random.randrange(1, 3))
    assignments = ", ".join(
        f"{_random_spelling(random, c)} = {_random_value(random, c)}" for c in columns
    )
    return f"UPDATE {_random_bookings_table_name(random)}\n set {assignments} WHERE {_random_condition(random)}"


def _random_insert(random: Random) -> str:
    columns = random.sample(COLUMNS, random.choice([7, 7, 7, 6, 3]))
    rows = [
        [_random_value(random, c) for c in columns]
        for _ in range(random.randrange(1, 4))
    ]
    for values in rows:
        if random.random() < 0.2:
            values[0] = random.choice(
                ["null", "NOW()", "CONCAT('a,)', (1))", "1, 2", "@v"]
            )
    table = random.choice(
        [_random_bookings_table_name(random)] * 4 + ["crm.tags", "crm.gone"]
    )
    columns_sql = ", ".join(_random_spelling(random, column) for column in columns)
    values_sql = ", ".join(f"({', '.join(values)})" for values in rows)
    return f"{random.choice(['INSERT', 'insert', 'REPLACE'])} INTO {table} ({columns_sql}) VALUES {values_sql}"


def statement(random: Random) -> str:
    variable = random.choice(["v", "V", "v1", "last_insert_id"])
    extra_predicate = random.choice(
        ["OR 1", "&& x", "AND venue_id > 1"]
        + ["AND note IS NOT NULL", "AND NOT status", "AND colour=1"]
    )
    lookup = f"{random.choice(COLUMNS)} FROM {_random_bookings_table_name(random)} WHERE {_random_condition(random)}"
    other_statements = [
        f"SELECT count(*) FROM {_random_bookings_table_name(random)} b WHERE b.{_random_condition(random)} AND f(x) = @y",
        "UPDATE shop.bookings SET booking_id = 1 WHERE booking_id = 2",
        "UPDATE shop.bookings SET note = 'a', NOTE = 'b' WHERE booking_id = 2",
        "UPDATE crm.tags SET colour = 1 WHERE note = 2",
        "UPDATE crm.tags SET note = 'where'",
        "DELETE FROM crm.tags WHERE status = 1",
        "DELETE FROM Shop.bookings WHERE booking_id = 1",
        "DELETE bookings",
        "DROP TABLE x",
        "(SELECT 1)",
        "select 1 from (select 2) t where a = 1.50",
    ]
    return random.choice(
        [
            plain_change(random),
            f"{plain_change(random)} {extra_predicate}",
            _random_insert(random),
            _random_insert(random),
            f"SET @{variable} = (SELECT {random.choice([*TEXTS, '12'])})",
            f"set @{variable}=( select {lookup} )",
            f"UPDATE bookings SET note = @{variable}, status = '@v@v1 @v;' WHERE booking_id = @{variable}",
            random.choice(other_statements),
            random.choice(other_statements),
        ]
    )


def script(random: Random) -> str:
    make_statement = random.choice([plain_change, statement])
    separators = [";", " ;\n", "; ;"]
    statements = [
        make_statement(random) + random.choice(separators)
        for _ in range(random.randrange(7))
    ]
    suffixes = [
        "UPDATE bookings SET note = 'open; end",
        "SET x = '\\",
        " COMMIT ",
        "\n",
    ]
    return "".join(statements) + (
        random.choice(suffixes) if random.random() < 0.15 else ""
    )


def general_log(random: Random) -> list[str]:
    lines = ["made-up banner", ""]
    for _ in range(random.randrange(60)):
        time_prefix = random.choice(
            ["\t\t"] * 3 + [f"240709 {random.randrange(26):2}:00:07\t"]
        )
        command, argument = random.choice(
            [("Query", statement(random))] * 6
            + [("Connect", random.choice(LOGINS))]
            + [("Init DB", random.choice(["shop", "crm", ""]))]
            + [("Quit", ""), ("Query", "SELECT 'a")]
        )
        thread_id = random.choice(["1", "2", "123456", ""])
        lines += f"{time_prefix}{thread_id:>6} {command}\t{argument}".split("\n")
    return corrupt_lines(random, lines, ["", " Query", "\t\tQuery"])


def status_dump(random: Random) -> str | None:
    lines = [
        "",
        "=" * 37,
        "3 queries inside InnoDB, 0 queries in queue",
        "History list length 12",
    ]
    for title in [
        "LATEST FOREIGN KEY ERROR",
        "LATEST DETECTED DEADLOCK",
    ] * random.randrange(3):
        timestamp_line = f"2024-07-09  1{random.randrange(3)}:00:00 0x1"
        lines += ["-" * 24, title, "-" * 24, timestamp_line, ""]
        lines += ["---OLD ruler", "TRANSACTION 5, ACTIVE 9 sec"]
        lines += ["-" * 12]
    for txn_index in range(random.randrange(14)):
        active_secs = random.choice([0, 1, 3, 10, 30, 31, 400000])
        row_lock_count = random.choice([0, 5, 1000, 1059999])
        states = [f"ACTIVE {active_secs} sec"] * 6 + [
            f"ACTIVE (PREPARED) {active_secs} sec",
            "not started",
        ]
        state = random.choice(states)
        prefix = random.choice(["", "LOCK WAIT ", "LOCK WAIT ", "ROLLING BACK "])
        thread_info = random.choice(
            [
                "h web_app update",
                "h  Web_App",
                "Waiting for x",
                "thread declared",
                "h",
                "",
                "event_scheduler x",
                "Update_rows_log_event::f(1) x",
                "closing tables",
            ]
        )
        lock_template = "RECORD LOCKS space id 1 page no {} n bits 8 lock_mode X"
        lines += [
            f"---TRANSACTION {random.choice(['A', 'B'])}{txn_index % 3}, {state}",
            f"{prefix}2 lock struct(s), {row_lock_count} row lock(s)"
            + random.choice(["", ", undo log entries 7"]),
            f"MySQL thread id {txn_index % 4}, OS thread handle 1, query id 9 {thread_info}",
            *random.choice(
                [[], [""], ["SELECT 1", "", " FROM\rt"], ["show engine innodb status"]]
            ),
            *random.choice([[], ["------- TRX HAS BEEN WAITING"], ["Trx read view x"]]),
            *[lock_template.format(random.randrange(9)) + " waiting"]
            * random.choice([0, 1, 1, 1]),
            *random.choice([[], ["-" * 18], ["TABLE LOCK table x"]]),
            lock_template.format(random.choice([txn_index, txn_index, 1])),
        ]
    lines += [
        "-" * 8,
        "2 read views open inside InnoDB",
        "-" * 28,
        "END OF INNODB MONITOR OUTPUT",
    ]
    noise_lines = ["", "-" * 8, "=====", "4 transactions active inside InnoDB"]
    body = "\n".join(corrupt_lines(random, lines, noise_lines))
    return random.choice([body] * 8 + [body[: random.randrange(len(body))], "", None])


def schema_dump(random: Random) -> list[str]:
    types = [
        "varchar(128)",
        "char(255)",
        "varchar(256)",
        "varchar(127)",
        "text",
        "decimal(12,2)",
        "int COMMENT 'varchar(300)'",
        "enum('a')",
        "varbinary(300)",
    ]
    lines = []
    for table in random.choices(["bookings", "tags", "new"], k=4):
        lines += [f"CREATE TABLE `{table}` ("]
        lines += [f"  `{name}` {random.choice(types)} NOT NULL," for name in "abcd"]
        key_clauses = ["PRIMARY KEY", "UNIQUE KEY `u`", "KEY `a`", "FULLTEXT KEY `f`"]
        for key in random.sample(key_clauses, 2):
            key_columns = random.sample("abcdef", 2)
            key_parts = [
                f"`{name}`{random.choice(['', '(10)'])}" for name in key_columns
            ]
            lines += [f"  {key} ({','.join(key_parts)}) COMMENT '(`d`)',"]
        engine = f") ENGINE={random.choice(['InnoDB', 'MyISAM'])} DEFAULT CHARSET=utf8"
        lines += random.choice(
            [[engine + ";"], [engine + ";"], [engine, " PARTITION BY x;"], []]
        )
        for _ in range(random.randrange(3)):
            rows = [
                f"({random.choice(TEXTS)},-1.50,{random.choice(TEXTS)})"
                for _ in range(3)
            ]
            lines += [
                f"INSERT INTO `{table}` VALUES {','.join(rows)}{random.choice(';;;; ')}"
            ]
    lines += random.choice([["-- Dump completed on 2024-07-09"]] * 3 + [[]])
    return corrupt_lines(
        random, lines, ["", ";", "  `z` varchar(200),", ") ENGINE=MyISAM"]
    )


def grant_listing(random: Random) -> list[str]:
    lines = []
    for _ in range(random.randrange(25)):
        quote = random.choice("'`")
        user = random.choice(["web_app", "web_app", "Web_App", ""])
        host = random.choice(["192.0.2.%", "192.0.2.%", "192x0.2.%", "203.0.113.%"])
        account = f"{quote}{user}{quote}@{quote}{host}{quote}"
        privileges = random.choice(
            [
                "ALL PRIVILEGES",
                "USAGE",
                "SELECT, INSERT",
                "DELETE,  LOCK TABLES",
                "SELECT",
                "UPDATE (`a`, b), INSERT (`c`)",
            ]
        )
        target = random.choice(["*.*", "`shop`.*", "`shop`.`bookings`", "`old`.`t`"])
        suffix = random.choice(
            ["", ";", " WITH GRANT OPTION", " IDENTIFIED BY PASSWORD '*MADE-UP'"]
        )
        other_lines = [
            f"-- Grants for {account}",
            f"GRANT PROXY ON {account} TO {account}",
            f"GRANT `role` TO {account}",
        ]
        grant = f"GRANT {privileges} ON {target} TO {account}{suffix}"
        lines += [random.choice([grant] * 9 + other_lines)]
    return corrupt_lines(random, lines, [""])
