"""Default values shared across jobs."""

from datetime import UTC, datetime

from opsight.operators.tables import ApplicationTable

# Job functions never read the system clock, so reruns are deterministic. The CLI and schedulers
# pass `now`; otherwise jobs default to this timestamp.
AS_OF = datetime(2024, 7, 10, 12, tzinfo=UTC)
TODAY = AS_OF.date()

# Default table for jobs that restore, modify, partition or profile a table.
BOOKINGS = ApplicationTable(
    schema_name="shop",
    table_name="bookings",
    column_types={
        "booking_id": "bigint",
        "customer_id": "bigint",
        "venue_id": "bigint",
        "status": "string",
        "amount": "decimal(12,2)",
        "note": "string",
        "created_at": "timestamp",
    },
    key=["booking_id"],
    not_null=["created_at"],
    partition_column="created_at",
)

TAGS = ApplicationTable(
    schema_name="crm",
    table_name="tags",
    column_types={"customer_id": "bigint", "tag": "string", "weight": "int"},
    key=["customer_id", "tag"],
    copied_as="customer_tags",
)

# All tables that have fleet copies, used by multi-table jobs.
COPIED_TABLES = (BOOKINGS, TAGS)
