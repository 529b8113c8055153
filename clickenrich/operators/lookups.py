"""Look-ups of the action dictionary in its fourteen roles.

Every role is a left equi-join of one foreign key with ``actions.idaction``;
the key itself is kept as ``<role>_id`` even when it points to no action,
the action's ``type`` is never checked against the role, and only the page
URL exposes the action's ``url_prefix``.

Two plans give the same rows:

* ``broadcast``: one broadcast of the dictionary, reused by every role, and
  one broadcast hash join per role. No shuffle; chosen when the dictionary
  is measured to be small.
* ``shuffle``: the keys of all roles are unpivoted into narrow
  ``(row, role, key)`` references, joined with the dictionary once, gathered
  back per row (at most fourteen references each) and joined to the rows on
  their unique id. The wide rows are never shuffled for the look-ups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.schema import HIT_ROLES, VISIT_ROLES, Role

BROADCAST = "broadcast"
SHUFFLE = "shuffle"
AUTO = "auto"

# Dictionaries up to this many bytes are broadcast to every task.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Fixed per-row cost assumed for a dictionary row besides its name.
_ROW_OVERHEAD = 48


def action_dictionary(actions: DataFrame) -> DataFrame:
    """The dictionary columns the roles read."""
    return actions.select("idaction", "name", "type", "url_prefix")


def dictionary_bytes(actions: DataFrame) -> int:
    """Measured size of the dictionary as the look-ups hold it (one small job)."""
    row = action_dictionary(actions).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length("name")), F.lit(0)).alias("name_bytes"),
    ).first()
    return int(row["rows"]) * _ROW_OVERHEAD + int(row["name_bytes"])


def choose_strategy(actions: DataFrame, strategy: str = AUTO,
                    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> str:
    if strategy in (BROADCAST, SHUFFLE):
        return strategy
    if strategy != AUTO:
        raise ValueError(f"unknown look-up strategy {strategy!r}")
    return BROADCAST if dictionary_bytes(actions) <= broadcast_limit else SHUFFLE


def _role_outputs(role: Role, key: F.Column, name: F.Column, type_: F.Column,
                  prefix: F.Column) -> list[F.Column]:
    cols = [key.alias(role.id_column), name.alias(role.name)]
    if role.name == "url":
        cols.append(prefix.alias("url_prefix"))
    cols.append(type_.alias(role.type_column))
    return cols


def _resolve_broadcast(rows: DataFrame, dictionary: DataFrame, roles: Sequence[Role],
                       keep: Sequence[str]) -> DataFrame:
    out = rows.alias("rows")
    outputs: list[F.Column] = []
    for role in roles:
        a = f"dict_{role.name}"
        d = dictionary.alias(a)
        out = out.join(F.broadcast(d), F.col(f"rows.{role.key}") == F.col(f"{a}.idaction"), "left")
        outputs += _role_outputs(role, F.col(f"rows.{role.key}"), F.col(f"{a}.name"),
                                 F.col(f"{a}.type"), F.col(f"{a}.url_prefix"))
    return out.select([F.col(f"rows.{c}").alias(c) for c in keep] + outputs)


def _resolve_shuffle(rows: DataFrame, dictionary: DataFrame, roles: Sequence[Role],
                     row_key: Sequence[str], keep: Sequence[str]) -> DataFrame:
    refs = rows.select(
        *row_key,
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("role"), F.col(r.key).cast("bigint").alias("key"))
            for i, r in enumerate(roles)
        ])),
    ).where(F.col("key").isNotNull())
    dim = dictionary.withColumnRenamed("idaction", "key")
    resolved = refs.join(dim, "key", "left")
    packed = resolved.groupBy(*row_key).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("role"), F.struct("name", "type", "url_prefix"),
        ))).alias("__found")
    )
    out = rows.join(packed, list(row_key), "left")
    outputs: list[F.Column] = []
    for i, role in enumerate(roles):
        hit = F.col("__found")[F.lit(i)]
        outputs += _role_outputs(role, F.col(role.key), hit.getField("name"),
                                 hit.getField("type"), hit.getField("url_prefix"))
    return out.select([F.col(c) for c in keep] + outputs)


def names_by_visit(keys: DataFrame, actions: DataFrame) -> DataFrame:
    """The dictionary entries that a visit uses, one row per ``idvisit`` with a
    map of them in ``found``. ``keys``: ``idvisit`` and an array of ``keys``.

    A visit uses an entry several times, as a page and as the page before the
    next one. Its name moves once."""
    used = keys.repartition("idvisit").select("idvisit", F.explode("keys").alias("key")).where(
        F.col("key").isNotNull()).dropDuplicates(["idvisit", "key"])
    named = used.join(action_dictionary(actions).withColumnRenamed("idaction", "key"), "key")
    entry = F.struct("key", F.struct("name", "type", "url_prefix"))
    return named.repartition("idvisit").groupBy("idvisit").agg(F.map_from_entries(F.collect_list(entry)).alias("found"))


def role_keys(roles: Sequence[Role]) -> F.Column:
    return F.array(*[F.col(r.key).cast("bigint") for r in roles]).alias("keys")


def found_roles(roles: Sequence[Role], keys: Mapping[str, F.Column]) -> list[F.Column]:
    """The output columns of ``roles``, taken from the map ``found`` by their ``keys``."""
    outputs: list[F.Column] = []
    for role in roles:
        hit = F.col("found")[keys[role.key].cast("bigint")]
        outputs += _role_outputs(role, keys[role.key], hit.getField("name"), hit.getField("type"), hit.getField("url_prefix"))
    return outputs


def resolve_roles(
    rows: DataFrame,
    actions: DataFrame,
    roles: Sequence[Role],
    row_key: str | Sequence[str],
    keep: Sequence[str] | None = None,
    strategy: str = AUTO,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """``rows`` (unique in ``row_key``, one column or several) with every
    role's id, name and type.

    ``keep`` lists the columns of ``rows`` to carry through (default: all).
    """
    row_key = [row_key] if isinstance(row_key, str) else list(row_key)
    keep = list(keep) if keep is not None else list(rows.columns)
    dictionary = action_dictionary(actions)
    plan = choose_strategy(actions, strategy, broadcast_limit)
    if plan == BROADCAST:
        return _resolve_broadcast(rows, dictionary, roles, keep)
    return _resolve_shuffle(rows, dictionary, roles, row_key, keep)


def resolve_hit_roles(hits: DataFrame, actions: DataFrame, keep: Sequence[str] = ("idlink_va",),
                      strategy: str = AUTO) -> DataFrame:
    """Distinct hits with their ten roles resolved."""
    return resolve_roles(hits, actions, HIT_ROLES, "idlink_va", keep, strategy)


def resolve_visit_roles(visits: DataFrame, actions: DataFrame, keep: Sequence[str] = ("idvisit",),
                        strategy: str = AUTO,
                        row_key: str | Sequence[str] = "idvisit") -> DataFrame:
    """Visits (one row per ``row_key``, by default one per idvisit) with
    their entry and exit roles resolved."""
    return resolve_roles(visits, actions, VISIT_ROLES, row_key, keep, strategy)


def dangling_action_keys(hits: DataFrame, visits: DataFrame, actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """Per role: rows whose key points to no action, distinct such keys, null keys.

    ``hits`` must hold each hit once and ``visits`` each visit's current
    state. All fourteen roles are counted in one pass: the keys are unpivoted
    into narrow references and counted per role and key, so that a frequent key
    never piles up in one task. These counts are matched against the dictionary
    once: a broadcast of it when it is measured small, else a shuffle join.
    """
    def refs(df: DataFrame, roles: Sequence[Role]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r.name).alias("role"), F.col(r.key).cast("bigint").alias("key"))
            for r in roles
        ])))

    uses = refs(hits, HIT_ROLES).unionByName(refs(visits, VISIT_ROLES)).groupBy("role", "key").agg(
        F.count(F.lit(1)).alias("rows"))
    known = action_dictionary(actions).select(F.col("idaction").alias("key"), F.lit(True).alias("known"))
    if choose_strategy(actions, strategy) == BROADCAST:
        known = F.broadcast(known)
    points_nowhere = F.col("key").isNotNull() & F.col("known").isNull()
    counted = uses.join(known, "key", "left").groupBy("role").agg(
        F.sum(F.when(points_nowhere, F.col("rows"))).alias("dangling_rows"),
        F.count_if(points_nowhere).alias("dangling_keys"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_rows"),
    )
    spark = hits.sparkSession
    roles = spark.createDataFrame([(r.name, i) for i, r in enumerate(HIT_ROLES + VISIT_ROLES)],
                                  "role string, ord int")
    return (
        roles.join(counted, "role", "left")
        .orderBy("ord")
        .select(
            "role",
            F.coalesce("dangling_rows", F.lit(0)).cast("bigint").alias("dangling_rows"),
            F.coalesce("dangling_keys", F.lit(0)).cast("bigint").alias("dangling_keys"),
            F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        )
    )
