"""Apply a change data capture (CDC) feed of enrollments, updates and disenrollments to the roster.

The roster state holds the latest update per member, with deletes kept as tombstones. Every row retains its change
timestamp, so applying a batch is idempotent and late or out-of-order batches give the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.sources.schemas import MEMBER_UPDATES, MEMBERS

DELETE = "delete"


def build_initial_state(members: DataFrame) -> DataFrame:
    """Convert a roster to updates with a null update ID and timestamp, so any real update supersedes them."""
    return members.select(
        *(
            (
                F.col(field.name)
                if field.name in MEMBERS.names
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in MEMBER_UPDATES
        )
    )


def apply_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates, keeping each member's latest by ``changed_at`` and breaking ties by highest ``update_id``."""
    value_cols = [name for name in MEMBER_UPDATES.names if name != "member_id"]
    return (
        state.unionByName(updates.filter(F.col("member_id").isNotNull()))
        .groupBy("member_id")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("changed_at", "update_id")).alias(
                "deciding"
            )
        )
        .select("member_id", "deciding.*")
    )


def effective_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each member's latest update if the member is new or the update supersedes their row in ``state``."""
    version = F.struct("changed_at", "update_id")
    latest_updates = apply_updates(updates.limit(0), updates)
    joined_df = latest_updates.join(
        state.select("member_id", version.alias("stored")), "member_id", "left"
    )
    return joined_df.filter(
        F.col("stored").isNull() | (version > F.col("stored"))
    ).drop("stored")


def enrolled_members(state: DataFrame) -> DataFrame:
    """Return the current roster, excluding deleted members, with each row's ``last_update_id``."""
    active_members = state.filter(~F.col("change_type").eqNullSafe(DELETE))
    return active_members.select(
        *MEMBERS.names, F.col("update_id").alias("last_update_id")
    )
