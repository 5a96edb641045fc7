"""Channel directory: configured logins resolved to channel ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_channels(directory: DataFrame) -> DataFrame:
    """One row per lookup and login returned by the lookup's response.

    The response decides: a configured login the service did not return
    gives no row.  When a login is listed twice, the last entry's id wins.
    Each lookup's list is resolved inside its own row (no shuffle).
    """
    logins = F.array_distinct(F.transform("data", lambda e: e["login"]))

    def last_id(login):
        return F.try_element_at(F.filter("data", lambda e: e["login"].eqNullSafe(login)), F.lit(-1))["id"]

    return (directory
            .select("lookup_id", "fetched_at", "data",
                    F.explode(logins).alias("login"))
            .select("lookup_id", "fetched_at", "login",
                    last_id(F.col("login")).alias("channel_id")))


def watched_channel_ids(directory: DataFrame) -> DataFrame:
    """Distinct channel ids resolved by any lookup: the watch list."""
    return (resolve_channels(directory).select("channel_id")
            .where(F.col("channel_id").isNotNull()).distinct())


def configured_logins(directory: DataFrame) -> DataFrame:
    """Each lookup's configured logins: the list split on commas, untrimmed."""
    return (directory
            .select("lookup_id", "fetched_at",
                    F.posexplode(F.split("logins", ",")).alias("position", "login")))


def unresolved_logins(directory: DataFrame) -> DataFrame:
    """Configured logins that a lookup's response did not return.

    The service matches logins case-insensitively and answers in lower
    case, so a configured login counts as resolved when its lower-case form
    is a returned login; stray spaces are not trimmed and so show up here.
    Each lookup is checked inside its own row, with no shuffle.
    """
    returned = F.transform("data", lambda e: e["login"])
    return (directory
            .select("lookup_id", "fetched_at", returned.alias("_returned"),
                    F.posexplode(F.split("logins", ",")).alias("position", "login"))
            .where(~F.coalesce(F.array_contains("_returned", F.lower("login")), F.lit(False)))
            .select("lookup_id", "fetched_at", "position", "login"))
