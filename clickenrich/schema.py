"""Schemas of the tracker's log tables and the layout of the enriched document.

Everything that names columns lives here as data, so that the joins, the
document layouts and the tests are all generated from one description.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

HITS_DDL = (
    "idlink_va bigint, idsite int, kafka_push_uuid string, idvisitor binary, idvisit bigint, "
    "idaction_url bigint, idaction_name bigint, idaction_event_action bigint, "
    "idaction_event_category bigint, idaction_content_interaction bigint, "
    "idaction_content_name bigint, idaction_content_piece bigint, idaction_content_target bigint, "
    "idaction_url_ref bigint, idaction_name_ref bigint, custom_float double, "
    "server_time timestamp_ntz, time_spent_ref_action int, "
    "custom_var_k1 string, custom_var_v1 string, custom_var_k2 string, custom_var_v2 string, "
    "custom_var_k3 string, custom_var_v3 string, custom_var_k4 string, custom_var_v4 string, "
    "custom_var_k5 string, custom_var_v5 string, time_spent int, "
    "custom_dimension_1 string, custom_dimension_2 string, custom_dimension_3 string, "
    "custom_dimension_4 string, custom_dimension_5 string"
)

VISITS_DDL = (
    "idvisit bigint, idsite int, idvisitor binary, visit_last_action_time timestamp_ntz, "
    "visit_first_action_time string, visit_entry_idaction_name bigint, "
    "visit_entry_idaction_url bigint, visit_exit_idaction_name bigint, "
    "visit_exit_idaction_url bigint, user_id string, config_id binary, location_ip binary, "
    "visit_goal_buyer int, visit_goal_converted int, visitor_days_since_first int, "
    "visitor_days_since_order int, visitor_returning int, visitor_count_visits int, "
    "visit_total_actions int, visit_total_searches int, referer_keyword string, "
    "referer_name string, referer_type int, referer_url string, location_browser_lang string, "
    "config_browser_engine string, config_browser_name string, config_browser_version string, "
    "config_device_brand string, config_device_model string, config_device_type int, "
    "config_os string, config_os_version string, visit_total_events int, "
    "visitor_localtime string, visitor_days_since_last int, config_resolution string, "
    "config_cookie int, config_director int, config_flash int, config_gears int, "
    "config_java int, config_pdf int, config_quicktime int, config_realplayer int, "
    "config_silverlight int, config_windowsmedia int, visit_total_time int, "
    "location_city string, location_country string, location_latitude double, "
    "location_longitude double, location_region string"
)

ACTIONS_DDL = "idaction bigint, name string, hash bigint, type int, url_prefix int"

NOTIFICATIONS_DDL = (
    "msg_id bigint, topic string, topic_partition int, msg_offset bigint, msg_key string, "
    "value string, received_at timestamp_ntz"
)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    """StructType of a flat ``name type, ...`` list (no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


HITS_SCHEMA = _struct(HITS_DDL)
VISITS_SCHEMA = _struct(VISITS_DDL)
ACTIONS_SCHEMA = _struct(ACTIONS_DDL)
NOTIFICATIONS_SCHEMA = _struct(NOTIFICATIONS_DDL)

TABLE_SCHEMAS = {
    "hits": HITS_SCHEMA,
    "visits": VISITS_SCHEMA,
    "actions": ACTIONS_SCHEMA,
    "notifications": NOTIFICATIONS_SCHEMA,
}


@dataclass(frozen=True)
class Role:
    """One use of the action dictionary: a foreign key and the three document
    columns it produces (the key itself, the action's name and its type)."""

    name: str
    key: str
    type_column: str
    side: str  # "hit" or "visit": the table that holds the key

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


# The ten dictionary roles of a hit and the four of its visit, in document order.
HIT_ROLES = (
    Role("url", "idaction_url", "url_action_type", "hit"),
    Role("page_title", "idaction_name", "page_title_action_type", "hit"),
    Role("event_action", "idaction_event_action", "event_action_type", "hit"),
    Role("event_category", "idaction_event_category", "event_category_type", "hit"),
    Role("content_interaction", "idaction_content_interaction", "content_interaction_type", "hit"),
    Role("content_name", "idaction_content_name", "content_name_type", "hit"),
    Role("content_piece", "idaction_content_piece", "content_piece_type", "hit"),
    Role("content_target", "idaction_content_target", "content_target_type", "hit"),
    Role("url_ref", "idaction_url_ref", "url_ref_type", "hit"),
    Role("name_ref", "idaction_name_ref", "name_ref_type", "hit"),
)
VISIT_ROLES = (
    Role("entry_name", "visit_entry_idaction_name", "entry_name_type", "visit"),
    Role("entry_url", "visit_entry_idaction_url", "entry_url_type", "visit"),
    Role("exit_name", "visit_exit_idaction_name", "exit_name_type", "visit"),
    Role("exit_url", "visit_exit_idaction_url", "exit_url_type", "visit"),
)
ALL_ROLES = HIT_ROLES + VISIT_ROLES


def role_columns(role: Role) -> list[str]:
    """Document columns produced by one role; only the page URL exposes url_prefix."""
    cols = [role.id_column, role.name]
    if role.name == "url":
        cols.append("url_prefix")
    cols.append(role.type_column)
    return cols


# Visit columns copied into the document unchanged, in document order.
VISIT_COPIED = (
    "visit_goal_buyer", "visit_goal_converted", "visitor_days_since_first",
    "visitor_days_since_order", "visitor_returning", "visitor_count_visits",
    "visit_total_actions", "visit_total_searches", "referer_keyword", "referer_name",
    "referer_type", "referer_url", "location_browser_lang", "config_browser_engine",
    "config_browser_name", "config_browser_version", "config_device_brand",
    "config_device_model", "config_device_type", "config_os", "config_os_version",
    "visit_total_events", "visitor_localtime", "visitor_days_since_last", "config_resolution",
    "config_cookie", "config_director", "config_flash", "config_gears", "config_java",
    "config_pdf", "config_quicktime", "config_realplayer", "config_silverlight",
    "config_windowsmedia", "visit_total_time", "location_city", "location_country",
    "location_latitude", "location_longitude", "location_region",
)

# Hit columns copied into the document unchanged, in document order.
HIT_CUSTOM = (
    "custom_float",
    "custom_var_k1", "custom_var_v1", "custom_var_k2", "custom_var_v2",
    "custom_var_k3", "custom_var_v3", "custom_var_k4", "custom_var_v4",
    "custom_var_k5", "custom_var_v5",
    "custom_dimension_1", "custom_dimension_2", "custom_dimension_3",
    "custom_dimension_4", "custom_dimension_5",
    "time_spent", "time_spent_ref_action",
)


def _document_fields() -> tuple[str, ...]:
    fields = ["idlink_va", "idsite", "kafka_push_uuid", "idvisitor", "idvisit",
              "user_id", "config_id", "server_time"]
    for role in ALL_ROLES:
        fields += role_columns(role)
    fields += list(HIT_CUSTOM)
    fields += ["location_ip", "visit_first_action_time"]
    fields += list(VISIT_COPIED)
    return tuple(fields)


# The 112 fields of an enriched document, in document order.
DOCUMENT_FIELDS = _document_fields()

# The visit half of a document: every field that comes from the visit row.
VISIT_DOCUMENT_FIELDS = (
    ("user_id", "config_id")
    + tuple(c for r in VISIT_ROLES for c in role_columns(r))
    + ("location_ip", "visit_first_action_time")
    + VISIT_COPIED
)

# Field names under which the legacy layouts store two of the fields.
# The text layout spells the IP key with a trailing comma and space, the
# typed layout with a trailing space; both spell the category type with an extra n.
STRING_WRITER_RENAMES = {"location_ip": "location_ip, ", "event_category_type": "event_categoryn_type"}
TYPED_WRITER_RENAMES = {"location_ip": "location_ip ", "event_category_type": "event_categoryn_type"}

# The three fields the all-text layout keeps as timestamps.
STRING_LAYOUT_TIMESTAMPS = ("server_time", "visit_first_action_time", "visitor_localtime")
