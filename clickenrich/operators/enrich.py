"""The enrichment: every hit becomes one flat 112-field document.

A document is the hit, its visit's current state and fourteen look-ups of
the action dictionary, with the binary visitor, device and address fields
decoded. The plan resolves the ten hit roles on the hits and the four visit
roles on the visits, and joins the two halves last: joining the wide visit
row first would drag it through every look-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.functions.decode import (
    config_fingerprint,
    datetime_text_to_timestamp,
    ipv4_text,
    visitor_id_text,
)
from clickenrich.operators.lookups import (
    AUTO,
    BROADCAST,
    choose_strategy,
    found_roles,
    names_by_visit,
    resolve_hit_roles,
    resolve_visit_roles,
    role_keys,
)
from clickenrich.operators.snapshots import current_visits, distinct_hits
from clickenrich.schema import (
    DOCUMENT_FIELDS,
    HIT_CUSTOM,
    HIT_ROLES,
    VISIT_COPIED,
    VISIT_DOCUMENT_FIELDS,
    VISIT_ROLES,
)

# Hit columns a document needs besides the role keys.
_HIT_BASE = ("idlink_va", "idsite", "kafka_push_uuid", "idvisitor", "idvisit", "server_time")
# Hits of a visit that one task takes together.
BUSY_VISIT = 2_000


def enriched_visits(visits: DataFrame, actions: DataFrame, strategy: str = AUTO, current: bool = False) -> DataFrame:
    """The visit half of the documents, one row per ``idvisit``.

    Each visit's current state with the device id fingerprinted, the address
    decoded, the first-action time parsed and the entry and exit pages
    resolved; the other visit fields are copied. Pass ``current=True`` when
    ``visits`` already holds one current state per visit.
    """
    state = visits if current else current_visits(visits)
    return _visit_half(state, actions, ["idvisit"], strategy)


def enriched_visit_states(visits: DataFrame, actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """The visit half for every recorded state, one row per
    ``(idvisit, visit_last_action_time)``: what a document built while that
    state was the latest one would carry."""
    states = visits.dropDuplicates(["idvisit", "visit_last_action_time"])
    return _visit_half(states, actions, ["idvisit", "visit_last_action_time"], strategy)


def _decoded(state: DataFrame, key: list[str]) -> DataFrame:
    return state.select(
        *key,
        "user_id",
        config_fingerprint("config_id").alias("config_id"),
        *[r.key for r in VISIT_ROLES],
        ipv4_text("location_ip").alias("location_ip"),
        datetime_text_to_timestamp("visit_first_action_time").alias("visit_first_action_time"),
        *VISIT_COPIED,
    )


def _visit_half(state: DataFrame, actions: DataFrame, key: list[str], strategy: str) -> DataFrame:
    keep = [*key, "user_id", "config_id", "location_ip", "visit_first_action_time", *VISIT_COPIED]
    resolved = resolve_visit_roles(_decoded(state, key), actions, keep=keep, strategy=strategy,
                                   row_key=key)
    return resolved.select(*key, *VISIT_DOCUMENT_FIELDS)


def hit_half(hits: DataFrame, actions: DataFrame, strategy: str = AUTO, distinct: bool = False) -> DataFrame:
    """The hit half of the documents: each distinct hit with its ten roles
    resolved and its visitor id decoded."""
    h = hits if distinct else distinct_hits(hits)
    keep = [*_HIT_BASE, *HIT_CUSTOM]
    resolved = resolve_hit_roles(h, actions, keep=keep, strategy=strategy)
    return resolved.withColumn("idvisitor", visitor_id_text("idvisitor"))


def attach_visit_half(hit_rows: DataFrame, visit_half: DataFrame) -> DataFrame:
    """Hit rows left-joined to the visit half on ``idvisit``, laid out as documents.

    A visit may hold a large share of the hits (a robot). In a left join
    adaptive execution splits such a partition and repeats its one visit row.
    The visits are hashed: to sort the far more numerous wide hit rows would
    fill the memory, and then the disk.
    """
    joined = hit_rows.join(visit_half.hint("shuffle_hash"), "idvisit", "left")
    extra = [c for c in hit_rows.columns if c not in DOCUMENT_FIELDS]
    return joined.select(*DOCUMENT_FIELDS, *extra)


def enrich_hits(hits: DataFrame, visits: DataFrame, actions: DataFrame, strategy: str = AUTO,
                matches: DataFrame | None = None) -> DataFrame:
    """Every distinct hit as one 112-field document (the backfill). With ``matches``
    (msg_id, idlink_va), a document with its ``msg_id`` for each of them. Matches
    that bring the hit's ``idvisit`` along save looking it up.

    With a large dictionary, hits, names and visits all meet at the visit, and
    each moves once. Only the hits of very busy visits, which would fill a task,
    gather their names by hit and join the visit last."""
    strategy = choose_strategy(actions, strategy)
    if strategy == BROADCAST:
        return _enrich_by_hit(hits, visits, actions, strategy, matches)
    if matches is not None and "idvisit" not in matches.columns:
        visit_of = hits.select("idlink_va", "idvisit").repartition("idlink_va").dropDuplicates(["idlink_va"])
        matches = matches.join(visit_of, "idlink_va")
    busy = _busy_visits(hits)
    if busy is None:
        return _enrich_by_visit(hits, visits, actions, matches)

    def of_busy(df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(busy), df["idvisit"].eqNullSafe(busy["busy"]), how)

    of_others, of_these = (None if matches is None else of_busy(matches, how) for how in ("left_anti", "left_semi"))
    return _enrich_by_visit(of_busy(hits, "left_anti"), visits, actions, of_others).unionByName(
        _enrich_by_hit(of_busy(hits, "left_semi"), of_busy(visits, "left_semi"), actions, strategy, of_these))


def _busy_visits(hits: DataFrame) -> DataFrame | None:
    """Visits with over ``BUSY_VISIT`` hits (``busy``), at most one for as many
    hits; hits without a visit count as those of one. None if there are none."""
    busy = hits.groupBy("idvisit").agg(F.count("*").alias("hits")).where(
        (F.col("hits") > BUSY_VISIT) | F.col("idvisit").isNull()).select("idvisit").collect()
    return hits.sparkSession.createDataFrame([(r.idvisit,) for r in busy], "busy long") if busy else None


def _enrich_by_hit(hits: DataFrame, visits: DataFrame, actions: DataFrame, strategy: str,
                   matches: DataFrame | None) -> DataFrame:
    """Matches join the hits where those lie by idlink_va already; only then
    comes the visit, so finished documents are not moved again."""
    half = hit_half(hits, actions, strategy)
    if matches is not None:
        half = half.join(matches.select("msg_id", "idlink_va"), "idlink_va")
    return attach_visit_half(half, enriched_visits(visits, actions, strategy))


def _enrich_by_visit(hits: DataFrame, visits: DataFrame, actions: DataFrame, matches: DataFrame | None) -> DataFrame:
    """Hit and visit travel as one column each: a step then copies a document's
    hundred fields at once. Only the last step takes them apart."""
    keys = hits.select("idvisit", role_keys(HIT_ROLES)).union(
        current_visits(visits, ["idvisit", *[r.key for r in VISIT_ROLES]]).select("idvisit", role_keys(VISIT_ROLES)))
    of_hit = [c for c in (*_HIT_BASE, *HIT_CUSTOM, *[r.key for r in HIT_ROLES]) if c not in ("idvisit", "idlink_va")]
    rows = hits.repartition("idvisit").select("idvisit", "idlink_va", F.struct(*of_hit).alias("hit")).dropDuplicates(
        ["idvisit", "idlink_va"])
    message = []
    if matches is not None:
        message = ["msg_id"]
        rows = rows.join(_messages_by_visit(matches), "idvisit").select(
            "idvisit", "idlink_va", "hit", F.explode(F.col("messages")[F.col("idlink_va")]).alias("msg_id"))
    state = _decoded(current_visits(visits), ["idvisit"])
    of_visit = [c for c in state.columns if c != "idvisit"]
    whole = rows.join(names_by_visit(keys, actions), "idvisit", "left").join(
        state.select("idvisit", F.struct(*of_visit).alias("visit")), "idvisit", "left")
    fields = {c: F.col("hit")[c] for c in of_hit} | {c: F.col("visit")[c] for c in of_visit}
    fields["idvisitor"] = visitor_id_text(fields["idvisitor"])
    copied = [value.alias(c) for c, value in fields.items() if c in DOCUMENT_FIELDS]
    return whole.select("idvisit", "idlink_va", *copied, *found_roles((*HIT_ROLES, *VISIT_ROLES), fields), *message).select(
        *DOCUMENT_FIELDS, *message)


def _messages_by_visit(matches: DataFrame) -> DataFrame:
    """Per visit, a map from its matched hits to their messages."""
    per_hit = matches.repartition("idvisit").groupBy("idvisit", "idlink_va").agg(
        F.collect_list("msg_id").alias("messages"))
    return per_hit.groupBy("idvisit").agg(
        F.map_from_entries(F.collect_list(F.struct("idlink_va", "messages"))).alias("messages"))


def visit_state_times(visits: DataFrame) -> DataFrame:
    """``(idvisit, visit_state_time)``: the latest recorded state time per visit.

    A plain max per visit, partially aggregated before the shuffle."""
    return visits.groupBy("idvisit").agg(F.max("visit_last_action_time").alias("visit_state_time"))


def attach_visit(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Each distinct hit with the time of its visit's current state (null
    when the visit is missing; the hit is kept)."""
    h = hits.select("idlink_va", "idvisit").dropDuplicates(["idlink_va"])
    return h.join(visit_state_times(visits), "idvisit", "left").select(
        "idlink_va", "idvisit", "visit_state_time")


def hits_without_visit(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct hits whose visit has no row in the visit table."""
    known = visits.select("idvisit").distinct().withColumn("__present", F.lit(True))
    h = hits.select("idlink_va", "idvisit", "server_time").dropDuplicates(["idlink_va"])
    return (
        h.join(known, "idvisit", "left")
        .where(F.col("__present").isNull())
        .select("idlink_va", "idvisit", "server_time")
    )

