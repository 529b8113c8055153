"""Batch compositions: notifications replayed into documents, and the
diagnostic views built from the same building blocks.

Documents are only built for hits that are needed: the matched hit ids are
found first from two narrow columns, and the wide enrichment runs on those
hits alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.functions.decode import visitor_id_text
from clickenrich.operators.asof import visit_state_as_of
from clickenrich.operators.enrich import (
    enrich_hits,
    enriched_visit_states,
    hit_half,
    visit_state_times,
)
from clickenrich.operators.lookups import AUTO, choose_strategy, resolve_roles
from clickenrich.operators.notifications import match_hits, unannounced_hits
from clickenrich.schema import DOCUMENT_FIELDS, HIT_ROLES
from clickenrich.session import written


def documents_for_hits(hit_ids: DataFrame, hits: DataFrame, visits: DataFrame, actions: DataFrame,
                       strategy: str = AUTO) -> DataFrame:
    """Documents of the distinct hits whose ``idlink_va`` is in ``hit_ids``.

    The visit table is pruned to the visits of those hits before its
    current states are taken, and the dictionary plan is chosen once."""
    return enrich_hits(*_pruned(hit_ids, hits, visits), actions, strategy)


def _pruned(hit_ids: DataFrame, hits: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored first, as the chosen hits are read several times."""
    chosen = written(hits.join(hit_ids.select("idlink_va").distinct(), "idlink_va", "left_semi"), "hits")
    return chosen, visits.join(chosen.select("idvisit").distinct(), "idvisit", "left_semi")


def _few(wanted: DataFrame, hits: DataFrame) -> bool:
    return 4 * wanted.count() < hits.count()


def _documents(matches: DataFrame, hits: DataFrame, visits: DataFrame, actions: DataFrame,
               strategy: str, prune: bool) -> DataFrame:
    """A document for each of ``matches`` (msg_id, idlink_va). To prune reads the matches three
    times, so they are stored first; if they name a large share of the hits,
    pruning costs more than it saves and is left out."""
    if prune:
        matches = written(matches, "matches")
        if _few(matches, hits):
            hits, visits = _pruned(matches, hits, visits)
    return enrich_hits(hits, visits, actions, strategy, matches).select("msg_id", *DOCUMENT_FIELDS)


def documents_of_matches(matches: DataFrame, hits: DataFrame, visits: DataFrame, actions: DataFrame) -> DataFrame:
    """Documents of ``matches`` (msg_id, idlink_va), built for those hits alone."""
    return _documents(matches, hits, visits, actions, AUTO, prune=True)


def batch_enrich_notifications(notifications: DataFrame, hits: DataFrame, visits: DataFrame,
                               actions: DataFrame, strategy: str = AUTO, prune: bool = False) -> DataFrame:
    """One document per accepted message and matching hit: ``msg_id`` then
    the 112 fields. A message re-sent under a new id gives a second document.

    ``prune``: build documents only for the matched hits. Worth it for a
    small batch of messages against a large hit log (a micro-batch); a
    replay of the whole log matches most hits, so it enriches all of them
    once and pairs them with the matches by hit id."""
    matches = match_hits(notifications, hits, of_hit=("idvisit",)).drop("uuid")
    return _documents(matches, hits, visits, actions, strategy, prune)


def first_match_documents(notifications: DataFrame, hits: DataFrame, visits: DataFrame,
                          actions: DataFrame, strategy: str = AUTO, prune: bool = False) -> DataFrame:
    """One document per accepted message that matches: its lowest hit id."""
    matches = match_hits(notifications, hits, of_hit=("idvisit",)).groupBy("msg_id").agg(
        F.min("idlink_va").alias("idlink_va"), F.min_by("idvisit", "idlink_va").alias("idvisit"))
    return _documents(matches, hits, visits, actions, strategy, prune)


def backfill_unannounced_documents(notifications: DataFrame, hits: DataFrame, visits: DataFrame,
                                   actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """Documents of the hits that carry a uuid no accepted message announced,
    so that the stream and this backfill together cover every pushed hit."""
    ids = unannounced_hits(notifications, hits).select("idlink_va")
    return documents_for_hits(ids, hits, visits, actions, strategy)


def notification_page_views(notifications: DataFrame, hits: DataFrame, visits: DataFrame,
                            actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """For every message-to-hit match: the hit's page URL and title, its
    decoded visitor id and its visit's country. Only the two roles and the
    one visit column are looked up."""
    matches = match_hits(notifications, hits).select("msg_id", "idlink_va")
    chosen = (
        hits.select("idlink_va", "idvisit", "idvisitor", "idaction_url", "idaction_name")
        .repartition("idlink_va")
        .dropDuplicates(["idlink_va"])
    )
    strategy = choose_strategy(actions, strategy)
    roles = [r for r in HIT_ROLES if r.name in ("url", "page_title")]
    named = resolve_roles(chosen, actions, roles, "idlink_va",
                          keep=["idlink_va", "idvisit", "idvisitor"], strategy=strategy)
    # Only the country of each visit's latest state is needed: a narrow max_by.
    countries = visits.groupBy("idvisit").agg(
        F.max_by("location_country", "visit_last_action_time").alias("location_country"))
    with_country = named.join(countries, "idvisit", "left")
    return matches.join(with_country, "idlink_va", "inner").select(
        "msg_id", "idlink_va", "url", "page_title",
        visitor_id_text("idvisitor").alias("idvisitor"), "location_country",
    )


def _live_requests(notifications: DataFrame, hits: DataFrame, visits: DataFrame) -> DataFrame:
    """``(msg_id, idlink_va, idvisit, received_at, seen_state_time)`` for every
    match: the visit state recorded when the message arrived."""
    matches = match_hits(notifications, hits, keep=("received_at",)).select("msg_id", "idlink_va", "received_at")
    hit_visits = hits.select("idlink_va", "idvisit").dropDuplicates(["idlink_va"])
    requests = matches.join(hit_visits, "idlink_va", "inner")
    return visit_state_as_of(requests, visits, at="received_at", key=["msg_id", "idlink_va"])


def live_lookup_documents(notifications: DataFrame, hits: DataFrame, visits: DataFrame,
                          actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """One document per accepted message and matching hit, with the visit as
    recorded when the message arrived (the latest state not after its
    arrival), as a stream reading the live visit table would build it.
    Columns: ``msg_id``, the 112 fields, ``visit_state_time`` (the state used)."""
    strategy = choose_strategy(actions, strategy)
    requests = written(_live_requests(notifications, hits, visits), "live-requests")
    if _few(requests, hits):
        hits = hits.join(requests.select("idlink_va").distinct(), "idlink_va", "left_semi")
        visits = visits.join(requests.select("idvisit").distinct(), "idvisit", "left_semi")
    half = hit_half(hits, actions, strategy)
    states = enriched_visit_states(visits, actions, strategy)
    states = states.withColumnRenamed("visit_last_action_time", "seen_state_time")
    with_hit = requests.select("msg_id", "idlink_va", "seen_state_time").join(half, "idlink_va", "inner")
    docs = with_hit.join(states.hint("shuffle_hash"), ["idvisit", "seen_state_time"], "left")
    return docs.select("msg_id", *DOCUMENT_FIELDS, F.col("seen_state_time").alias("visit_state_time"))


def stale_live_documents(notifications: DataFrame, hits: DataFrame, visits: DataFrame) -> DataFrame:
    """Live documents whose visit changed after the message was processed:
    the state seen at arrival differs from the visit's latest state."""
    requests = _live_requests(notifications, hits, visits)
    latest = visit_state_times(visits).withColumnRenamed("visit_state_time", "current_state_time")
    joined = requests.join(latest, "idvisit", "left")
    return joined.where(~F.col("seen_state_time").eqNullSafe(F.col("current_state_time"))).select(
        "msg_id", "idlink_va", "idvisit", "seen_state_time", "current_state_time")
