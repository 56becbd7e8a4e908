"""The Parquet tables that describe a fleet, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsight.session import use_utc
from opsight.sources.files import Files

_ROW_GROUP_BYTES = 128 * 2**20
_COORDINATE_TYPE = "struct<file: string, pos: bigint>"
LINES_SCHEMA = "instance_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "instances": f"""
        instance_id bigint, host_name string, cluster_id bigint, server_id string,
        source_id bigint, uploaded_log_file string, tracked_tables array<string>,
        auto_increment_step int, snapshot_log {_COORDINATE_TYPE}, archived_booking_id bigint,
        active_runtime_id bigint,
        restore_requests array<struct<backup_id: string, point: string>>""",
    "binlog_lines": LINES_SCHEMA,
    "general_log_lines": LINES_SCHEMA,
    "tool_lines": "instance_id bigint, kind string, file_name string, line_no bigint, line string",
    "status_dumps": "instance_id bigint, sampled_at timestamp, body string",
    "monitor_samples": f"""
        instance_id bigint, probe string, run_id bigint, sampled_at timestamp,
        source_log {_COORDINATE_TYPE}, io_log {_COORDINATE_TYPE}, sql_log {_COORDINATE_TYPE},
        sql_running boolean, heartbeat_at timestamp, latency_secs double, reading bigint,
        ceiling_value bigint""",
    "io_probes": """
        instance_id bigint, volume_group string, device string, issued_at timestamp,
        elapsed_us bigint, size_bytes bigint""",
    "file_listings": """
        instance_id bigint, listed_on date, path string, size_bytes bigint,
        modified_at timestamp, content_type string""",
    "catalog_tables": """
        instance_id bigint, schema_name string, table_name string, engine string,
        table_rows bigint, data_length bigint, index_length bigint, auto_increment bigint,
        column_list array<struct<
            name: string, data_type: string, column_type: string, extra: string>>,
        index_list array<struct<
            name: string, is_unique: boolean, column_names: array<string>,
            cardinalities: array<bigint>>>,
        partition_expression string,
        partition_list array<struct<name: string, description: string, table_rows: bigint>>,
        partition_step string, add_until string, drop_before string""",
    # Inventory columns in the order that backup tools store them, followed by `instance_id`.
    "backup_history": """
        uuid string, runtime_id bigint, start_time timestamp, end_time timestamp,
        bulocation string, logfile string, status int, level int, compressor string,
        uncompressor string, encryptor string, unencryptor string, cryptkey string,
        last_lsn bigint, backup_tool string, server_version string, backup_size bigint,
        ref_full_backup string, xid bigint, dumplist string, kubernetes_pod string,
        kubernetes_bucket string, kubernetes_db string, checkpoint string, binlog_file string,
        binlog_position string, binlog_first string, binlog_last string,
        binlog_last_ts timestamp, kubernetes_bucket_id string, kubernetes_bucket_secret string,
        level13_alert int, gtid_binlog_pos string, datadir_size bigint, case_insensitive int,
        instance_id bigint""",
    "bookings": """
        instance_id bigint, booking_id bigint, customer_id bigint, venue_id bigint,
        status string, amount decimal(12,2), note string, created_at timestamp""",
    "customer_tags": "instance_id bigint, customer_id bigint, tag string, weight int",
    "change_scripts": """
        script_id bigint, instance_id bigint, submitted_at timestamp, ticket string,
        default_schema string, dry_run boolean, commit_interval int, script string,
        replies array<struct<seq: int, errors: int, warnings: int, insert_id: bigint>>""",
}


class Fleet:
    """Reads the tables in a directory, each a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table by name, inferring the schema if none is declared."""
        reader = self._spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to use all cores, for expensive per-row processing.

        Each Parquet row group is read by a single task, so the table is repartitioned only if it
        is too small to have one row group per core.
        """
        cores = self._spark.sparkContext.defaultParallelism
        is_small = Files(self._spark).size(self._path(name)) < cores * _ROW_GROUP_BYTES
        return self[name].repartition(cores) if is_small else self[name]

    def tool_lines(self, kind: str) -> DataFrame:
        """Return the numbered lines for one kind of file: `dump`, `grants` or `backup_log`."""
        return self["tool_lines"].filter(col("kind") == kind).drop("kind")

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
