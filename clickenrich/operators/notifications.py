"""Operators on the notification log: decode, set aside, match and reconcile.

A notification announces one tracked hit by its uuid. These functions turn
the raw message log into accepted messages, rejected messages (with the
reason) and message-to-hit matches, and answer the operational questions
around them: which messages found nothing, which hits were never announced,
which uuids were sent twice, how late messages arrive.

Matching is exact (case and white space count), a null uuid matches nothing,
and repeated copies of a hit count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.functions.columns import folded
from clickenrich.functions.payload import EMPTY, MALFORMED, MISSING_UUID, with_parsed_payload


def parse_notifications(notifications: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: ``msg_id``, ``uuid``, ``reason`` (null when accepted),
    plus any ``keep`` columns of the message. No shuffle."""
    messages = notifications.select("msg_id", "value", *[k for k in keep if k != "value"])
    return with_parsed_payload(messages).select("msg_id", "uuid", "reason", *keep)


def reject_notifications(notifications: DataFrame) -> DataFrame:
    """Messages that cannot be used: ``msg_id``, ``value`` unchanged, ``reason``."""
    parsed = parse_notifications(notifications, keep=("value",))
    return parsed.where(F.col("reason").isNotNull()).select("msg_id", "value", "reason")


def accepted_notifications(notifications: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Usable messages: ``msg_id``, ``uuid`` and the ``keep`` columns."""
    parsed = parse_notifications(notifications, keep=keep)
    return parsed.where(F.col("reason").isNull()).select("msg_id", "uuid", *keep)


def announced_hit_keys(hits: DataFrame, of_hit: tuple[str, ...] = ()) -> DataFrame:
    """``(idlink_va, kafka_push_uuid)`` of hits that carry a uuid, copies removed,
    and the columns ``of_hit``.

    Only two narrow columns are read from the hit log besides, and the copy removal
    is keyed by the uuid first, so the exchange it needs is the same one the
    uuid join needs.
    """
    return (
        hits.select("kafka_push_uuid", "idlink_va", *of_hit)
        .where(F.col("kafka_push_uuid").isNotNull())
        .repartition("kafka_push_uuid")
        .dropDuplicates(["kafka_push_uuid", "idlink_va"])
    )


def match_hits(notifications: DataFrame, hits: DataFrame, keep: tuple[str, ...] = (),
               of_hit: tuple[str, ...] = ()) -> DataFrame:
    """Every accepted message paired with every distinct hit carrying its uuid:
    ``msg_id``, ``idlink_va``, ``uuid`` (+ ``keep`` message and ``of_hit`` hit columns).

    A re-sent uuid yields one row per message; a uuid shared by two hits
    yields one row per hit. Unmatched messages yield nothing.
    """
    accepted = accepted_notifications(notifications, keep=keep)
    keys = announced_hit_keys(hits, of_hit)
    return accepted.join(keys, accepted["uuid"] == keys["kafka_push_uuid"], "inner").select(
        "msg_id", "idlink_va", "uuid", *keep, *of_hit
    )


def unmatched_notifications(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Accepted messages whose uuid no hit carries: ``msg_id``, ``uuid``,
    ``received_at``; kept so they can be replayed once the hit lands."""
    accepted = accepted_notifications(notifications)
    keys = hits.select(F.col("kafka_push_uuid").alias("uuid")).where(F.col("uuid").isNotNull())
    return accepted.join(keys, "uuid", "left_anti").select("msg_id", "uuid", "received_at")


def lookup_hits_by_uuid(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits announced by at least one accepted message, with the number of
    distinct messages carrying the hit's uuid.

    Messages are first counted per uuid (one row per uuid), so the join with
    the hits never multiplies rows."""
    per_uuid = accepted_notifications(notifications, keep=()).groupBy("uuid").agg(
        F.count_distinct("msg_id").alias("messages"))
    keys = announced_hit_keys(hits)
    return keys.join(per_uuid, keys["kafka_push_uuid"] == per_uuid["uuid"], "inner").select(
        "idlink_va", "kafka_push_uuid", "messages")


def notification_outcomes(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Exactly five rows: how many messages were empty, malformed, missing a
    uuid, unmatched or matched, and how many documents (matches) each group
    produced. The message counts add up to the size of the log."""
    # Messages are counted per uuid, or per reason if they have none: one row
    # for each takes part in the join, whatever the number of messages.
    said = parse_notifications(notifications).groupBy("reason", "uuid").agg(F.count(F.lit(1)).alias("messages"))
    per_uuid = announced_hit_keys(hits).groupBy("kafka_push_uuid").agg(F.count(F.lit(1)).alias("hits"))
    outcome = F.when(F.col("hits").isNull(), F.lit("unmatched")).otherwise(F.lit("matched"))
    counted = said.join(per_uuid, F.col("uuid") == F.col("kafka_push_uuid"), "left").groupBy(
        F.coalesce("reason", outcome).alias("outcome")
    ).agg(F.sum("messages").alias("messages"), F.sum(F.col("messages") * F.col("hits")).alias("documents"))
    spark = notifications.sparkSession
    names = spark.createDataFrame(
        [(o, i) for i, o in enumerate((EMPTY, MALFORMED, MISSING_UUID, "unmatched", "matched"))],
        "outcome string, ord int",
    )
    return names.join(counted, "outcome", "left").orderBy("ord").select(
        "outcome",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
    )


def resent_notifications(notifications: DataFrame) -> DataFrame:
    """uuids carried by two or more accepted messages, with the first message
    (earliest arrival, ties to the lowest id) and the first and last arrival."""
    accepted = accepted_notifications(notifications)
    first = F.min(F.struct("received_at", "msg_id"))
    return (
        accepted.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            first.alias("first"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("messages") >= 2)
        .select(
            "uuid", "messages",
            F.col("first.msg_id").alias("first_msg_id"),
            F.col("first.received_at").alias("first_received_at"),
            "last_received_at",
        )
    )


def near_miss_uuids(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Unmatched messages whose uuid equals a hit's uuid once both are trimmed
    of surrounding white space and lower-cased: ``msg_id``, ``uuid`` as
    carried, ``idlink_va`` and ``kafka_push_uuid`` as stored."""
    unmatched = unmatched_notifications(notifications, hits).select(
        "msg_id", "uuid", folded("uuid").alias("folded"))
    keys = announced_hit_keys(hits).select(
        "idlink_va", "kafka_push_uuid", folded("kafka_push_uuid").alias("folded"))
    return unmatched.join(keys, "folded", "inner").select("msg_id", "uuid", "idlink_va", "kafka_push_uuid")


def announcement_delay(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """For every message-to-hit match, the seconds from the hit's time to the
    message's arrival (fractions kept; negative when the message came first)."""
    matches = match_hits(notifications, hits, keep=("received_at",))
    times = hits.select("idlink_va", "server_time").dropDuplicates(["idlink_va"])
    seconds = F.timestamp_diff("MICROSECOND", F.col("server_time"), F.col("received_at")) / F.lit(1_000_000.0)
    return matches.join(times, "idlink_va", "inner").select(
        "msg_id", "idlink_va", seconds.cast("double").alias("delay_seconds"))


def unannounced_hits(notifications: DataFrame, hits: DataFrame) -> DataFrame:
    """Distinct hits whose non-null uuid no accepted message carries:
    ``idlink_va``, ``kafka_push_uuid``, ``server_time``."""
    accepted = accepted_notifications(notifications, keep=()).select(
        F.col("uuid").alias("kafka_push_uuid")).distinct()
    candidates = (
        hits.select("idlink_va", "kafka_push_uuid", "server_time")
        .where(F.col("kafka_push_uuid").isNotNull())
    )
    return (
        candidates.join(accepted, "kafka_push_uuid", "left_anti")
        .dropDuplicates(["kafka_push_uuid", "idlink_va"])
        .select("idlink_va", "kafka_push_uuid", "server_time")
    )


def shared_uuid_hits(hits: DataFrame) -> DataFrame:
    """Non-null uuids carried by two or more distinct hits, with the number of
    hits and the lowest and highest hit id."""
    return (
        announced_hit_keys(hits)
        .groupBy("kafka_push_uuid")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("idlink_va").alias("first_idlink_va"),
            F.max("idlink_va").alias("last_idlink_va"),
        )
        .where(F.col("hits") >= 2)
    )
