WITH
{current_state},
{visit_half}
SELECT idvisit, entry_name_id, entry_name, entry_name_type, entry_url_id, entry_url, entry_url_type,
       exit_name_id, exit_name, exit_name_type, exit_url_id, exit_url, exit_url_type
FROM visit_half
