"""Account privilege jobs. Statements are generated for review and never executed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import grants
from opsight.session import materialize
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import build_text_layout
from opsight.sources.store import Store


def grants_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse grant listings into one row per account, object and privilege."""
    return grants.build_privilege_table(Fleet(spark, data_dir).tool_lines("grants"))


def grants_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four data privileges each account has on each object."""
    fleet = Fleet(spark, data_dir)
    return grants.build_privilege_matrix(
        fleet.tool_lines("grants"), fleet["catalog_tables"]
    )


def grants_sync(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write per-instance `sync_scripts` that reconcile privileges with the desired state."""
    diff_df = materialize(
        grants.diff_privileges(Fleet(spark, data_dir).tool_lines("grants"))
    )
    layout = build_text_layout(
        by=["instance_id"], order=[*grants.ACCOUNT_OBJECT_KEY[1:], "action"]
    )
    Store(spark, out).save("sync_scripts", grants.build_sync_script(diff_df), layout)
    return diff_df


def grants_rehost(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    user: str = "web_app",
    old_host: str = "192.0.2.%",
    new_host: str = "203.0.113.%",
    drop_old: bool = False,
) -> DataFrame:
    """Write per-instance `rehost_scripts` that clone a user's grants to a new host pattern."""
    lines_df = Fleet(spark, data_dir).tool_lines("grants")
    rehosted_df = materialize(grants.rehost_grants(lines_df, user, old_host, new_host))
    script_df = grants.build_rehost_script(
        rehosted_df, (user, old_host) if drop_old else None
    )
    layout = build_text_layout(by=["instance_id"], order=["line_no"])
    Store(spark, out).save("rehost_scripts", script_df, layout)
    return rehosted_df
