-- The visit fields of a document, one row per visit.
visit_half AS (
  SELECT v.idvisit, v.user_id,
         to_base64(unhex(md5(v.config_id))) AS config_id,
         v.visit_entry_idaction_name AS entry_name_id, en.name AS entry_name, en.type AS entry_name_type,
         v.visit_entry_idaction_url AS entry_url_id, eu.name AS entry_url, eu.type AS entry_url_type,
         v.visit_exit_idaction_name AS exit_name_id, xn.name AS exit_name, xn.type AS exit_name_type,
         v.visit_exit_idaction_url AS exit_url_id, xu.name AS exit_url, xu.type AS exit_url_type,
         CASE WHEN regexp_matches(hex(v.location_ip), '^0*[0-9A-F]{1,8}$') THEN
           CAST((('0x' || right(hex(v.location_ip), 8))::BIGINT >> 24) & 255 AS VARCHAR) || '.' ||
           CAST((('0x' || right(hex(v.location_ip), 8))::BIGINT >> 16) & 255 AS VARCHAR) || '.' ||
           CAST((('0x' || right(hex(v.location_ip), 8))::BIGINT >> 8) & 255 AS VARCHAR) || '.' ||
           CAST(('0x' || right(hex(v.location_ip), 8))::BIGINT & 255 AS VARCHAR) END AS location_ip,
         CASE WHEN regexp_matches(v.visit_first_action_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(v.visit_first_action_time, '%Y-%m-%d %H:%M:%S') END AS visit_first_action_time,
         v.visit_goal_buyer, v.visit_goal_converted, v.visitor_days_since_first, v.visitor_days_since_order,
         v.visitor_returning, v.visitor_count_visits, v.visit_total_actions, v.visit_total_searches,
         v.referer_keyword, v.referer_name, v.referer_type, v.referer_url, v.location_browser_lang,
         v.config_browser_engine, v.config_browser_name, v.config_browser_version, v.config_device_brand,
         v.config_device_model, v.config_device_type, v.config_os, v.config_os_version, v.visit_total_events,
         v.visitor_localtime, v.visitor_days_since_last, v.config_resolution, v.config_cookie, v.config_director,
         v.config_flash, v.config_gears, v.config_java, v.config_pdf, v.config_quicktime, v.config_realplayer,
         v.config_silverlight, v.config_windowsmedia, v.visit_total_time, v.location_city, v.location_country,
         v.location_latitude, v.location_longitude, v.location_region
  FROM current_state v
  LEFT JOIN actions en ON en.idaction = v.visit_entry_idaction_name
  LEFT JOIN actions eu ON eu.idaction = v.visit_entry_idaction_url
  LEFT JOIN actions xn ON xn.idaction = v.visit_exit_idaction_name
  LEFT JOIN actions xu ON xu.idaction = v.visit_exit_idaction_url
),
hit_half AS (
  SELECT h.idlink_va, h.idsite, h.kafka_push_uuid,
         CASE WHEN octet_length(h.idvisitor) BETWEEN 1 AND 8 THEN CAST(('0x' || hex(h.idvisitor))::UBIGINT AS VARCHAR) END AS idvisitor,
         h.idvisit, h.server_time,
         h.idaction_url AS url_id, u.name AS url, u.url_prefix, u.type AS url_action_type,
         h.idaction_name AS page_title_id, pt.name AS page_title, pt.type AS page_title_action_type,
         h.idaction_event_action AS event_action_id, ea.name AS event_action, ea.type AS event_action_type,
         h.idaction_event_category AS event_category_id, ec.name AS event_category, ec.type AS event_category_type,
         h.idaction_content_interaction AS content_interaction_id, ci.name AS content_interaction, ci.type AS content_interaction_type,
         h.idaction_content_name AS content_name_id, cn.name AS content_name, cn.type AS content_name_type,
         h.idaction_content_piece AS content_piece_id, cp.name AS content_piece, cp.type AS content_piece_type,
         h.idaction_content_target AS content_target_id, ct.name AS content_target, ct.type AS content_target_type,
         h.idaction_url_ref AS url_ref_id, ur.name AS url_ref, ur.type AS url_ref_type,
         h.idaction_name_ref AS name_ref_id, nr.name AS name_ref, nr.type AS name_ref_type,
         h.custom_float, h.custom_var_k1, h.custom_var_v1, h.custom_var_k2, h.custom_var_v2, h.custom_var_k3,
         h.custom_var_v3, h.custom_var_k4, h.custom_var_v4, h.custom_var_k5, h.custom_var_v5,
         h.custom_dimension_1, h.custom_dimension_2, h.custom_dimension_3, h.custom_dimension_4,
         h.custom_dimension_5, h.time_spent, h.time_spent_ref_action
  FROM distinct_hit_rows h
  LEFT JOIN actions u ON u.idaction = h.idaction_url
  LEFT JOIN actions pt ON pt.idaction = h.idaction_name
  LEFT JOIN actions ea ON ea.idaction = h.idaction_event_action
  LEFT JOIN actions ec ON ec.idaction = h.idaction_event_category
  LEFT JOIN actions ci ON ci.idaction = h.idaction_content_interaction
  LEFT JOIN actions cn ON cn.idaction = h.idaction_content_name
  LEFT JOIN actions cp ON cp.idaction = h.idaction_content_piece
  LEFT JOIN actions ct ON ct.idaction = h.idaction_content_target
  LEFT JOIN actions ur ON ur.idaction = h.idaction_url_ref
  LEFT JOIN actions nr ON nr.idaction = h.idaction_name_ref
),
documents AS (
  SELECT h.idlink_va, h.idsite, h.kafka_push_uuid, h.idvisitor, h.idvisit, v.user_id, v.config_id, h.server_time,
         h.url_id, h.url, h.url_prefix, h.url_action_type, h.page_title_id, h.page_title, h.page_title_action_type,
         h.event_action_id, h.event_action, h.event_action_type, h.event_category_id, h.event_category,
         h.event_category_type, h.content_interaction_id, h.content_interaction, h.content_interaction_type,
         h.content_name_id, h.content_name, h.content_name_type, h.content_piece_id, h.content_piece,
         h.content_piece_type, h.content_target_id, h.content_target, h.content_target_type, h.url_ref_id,
         h.url_ref, h.url_ref_type, h.name_ref_id, h.name_ref, h.name_ref_type,
         v.entry_name_id, v.entry_name, v.entry_name_type, v.entry_url_id, v.entry_url, v.entry_url_type,
         v.exit_name_id, v.exit_name, v.exit_name_type, v.exit_url_id, v.exit_url, v.exit_url_type,
         h.custom_float, h.custom_var_k1, h.custom_var_v1, h.custom_var_k2, h.custom_var_v2, h.custom_var_k3,
         h.custom_var_v3, h.custom_var_k4, h.custom_var_v4, h.custom_var_k5, h.custom_var_v5,
         h.custom_dimension_1, h.custom_dimension_2, h.custom_dimension_3, h.custom_dimension_4,
         h.custom_dimension_5, h.time_spent, h.time_spent_ref_action, v.location_ip, v.visit_first_action_time,
         v.visit_goal_buyer, v.visit_goal_converted, v.visitor_days_since_first, v.visitor_days_since_order,
         v.visitor_returning, v.visitor_count_visits, v.visit_total_actions, v.visit_total_searches,
         v.referer_keyword, v.referer_name, v.referer_type, v.referer_url, v.location_browser_lang,
         v.config_browser_engine, v.config_browser_name, v.config_browser_version, v.config_device_brand,
         v.config_device_model, v.config_device_type, v.config_os, v.config_os_version, v.visit_total_events,
         v.visitor_localtime, v.visitor_days_since_last, v.config_resolution, v.config_cookie, v.config_director,
         v.config_flash, v.config_gears, v.config_java, v.config_pdf, v.config_quicktime, v.config_realplayer,
         v.config_silverlight, v.config_windowsmedia, v.visit_total_time, v.location_city, v.location_country,
         v.location_latitude, v.location_longitude, v.location_region
  FROM hit_half h LEFT JOIN visit_half v USING (idvisit)
)
