"""Apply a CDC feed of creates, partial updates and deletes to the player profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from lootlake.functions.columns import all_not_null
from lootlake.operators.joins import salted_join
from lootlake.session import materialize, temporary_scratch
from lootlake.storage import Store, hashed_table

FIELDS = ("username", "nickname", "group_name")

PROFILES = hashed_table(
    "player_profiles",
    "player_id string, username string, nickname string, group_name string, "
    "last_changed_at timestamp",
    key=["player_id"],
)


def _is_after(position: Column, other: Column) -> Column:
    return position.isNotNull() & (other.isNull() | (position > other))


def compute_changed_profiles(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the final profile and an `exists` flag for each player in the change feed.

    Instead of replaying the feed, derive each profile from three aggregates: the latest delete,
    the first complete create after it, and the latest update to each field.
    """
    op, position = col("op"), col("position")
    changes = changes.filter(all_not_null("player_id", "changed_at")).select(
        "player_id", "op", struct("changed_at", "row_key").alias("position"), *FIELDS
    )

    def get_latest_update(field: str) -> Column:
        update = when((op == "update") & all_not_null(field), struct(position, field))
        return F.max(update).alias(f"new_{field}")

    latest_changes = changes.groupBy("player_id").agg(
        F.max(when(op == "delete", position)).alias("deleted"),
        F.max(when(op == "update", position)).alias("updated"),
        *map(get_latest_update, FIELDS),
    )
    creates = changes.filter((op == "create") & all_not_null(*FIELDS))
    first_creates = (
        salted_join(
            creates, latest_changes.select("player_id", "deleted"), ["player_id"]
        )
        .filter(_is_after(position, col("deleted")))
        .groupBy("player_id")
        .agg(F.min(struct(position, *FIELDS)).alias("create"))
    )
    stored_profiles = profiles.select(
        "player_id", struct(*FIELDS, "last_changed_at").alias("stored")
    )

    retained_profile = when(col("deleted").isNull(), col("stored"))
    new_profile = when(retained_profile.isNull(), col("create"))

    def resolve_field(field: str) -> Column:
        update = col(f"new_{field}")
        updated_value = when(
            _is_after(update.position, new_profile.position), update[field]
        )
        return coalesce(
            updated_value, new_profile[field], retained_profile[field]
        ).alias(field)

    last_changed_at = greatest(
        "updated.changed_at",
        new_profile.position.changed_at,
        retained_profile.last_changed_at,
    )
    return (
        latest_changes.join(first_creates, "player_id", "left")
        .join(stored_profiles, "player_id", "left")
        .select(
            "player_id",
            *map(resolve_field, FIELDS),
            last_changed_at.alias("last_changed_at"),
            (retained_profile.isNotNull() | new_profile.isNotNull()).alias("exists"),
        )
    )


def merge_changes(store: Store, players: DataFrame, changes: DataFrame) -> None:
    """Apply all current changes to the current players and sync the result to the profile table.

    Each profile is rebuilt from the player's row and changes, so late-arriving or corrected changes
    give the same result as on-time ones. Only profiles that differ are written, in one commit.
    """
    base_profiles = players.withColumn("last_changed_at", lit(None))
    base_profiles = PROFILES.conform(base_profiles.withColumnRenamed("id", "player_id"))
    with temporary_scratch(store.spark), store.transaction() as transaction:
        changed = materialize(compute_changed_profiles(base_profiles, changes))
        unchanged = base_profiles.join(changed, "player_id", "left_anti")
        final_profiles = materialize(
            unchanged.union(changed.filter(col("exists")).drop("exists"))
        )
        transaction.create(PROFILES)
        stored_profiles = transaction.read(PROFILES)
        transaction.delete(
            PROFILES, stored_profiles.join(final_profiles, "player_id", "left_anti")
        )
        transaction.upsert(
            PROFILES, materialize(final_profiles.subtract(stored_profiles))
        )
