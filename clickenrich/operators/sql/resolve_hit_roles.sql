WITH
{current_state},
{visit_half}
SELECT idlink_va, url_id, url, url_prefix, url_action_type, page_title_id, page_title, page_title_action_type,
       event_action_id, event_action, event_action_type, event_category_id, event_category, event_category_type,
       content_interaction_id, content_interaction, content_interaction_type, content_name_id, content_name,
       content_name_type, content_piece_id, content_piece, content_piece_type, content_target_id, content_target,
       content_target_type, url_ref_id, url_ref, url_ref_type, name_ref_id, name_ref, name_ref_type
FROM hit_half
