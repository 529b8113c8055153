SELECT DISTINCT idvisit, visit_last_action_time, to_base64(unhex(md5(config_id))) AS config_id FROM visits
