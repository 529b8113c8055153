SELECT DISTINCT idvisit, visit_last_action_time,
  CASE WHEN regexp_matches(visit_first_action_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
       THEN try_strptime(visit_first_action_time, '%Y-%m-%d %H:%M:%S') END AS visit_first_action_time
FROM visits
