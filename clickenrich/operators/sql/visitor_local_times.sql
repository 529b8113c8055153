SELECT DISTINCT idvisit, visit_last_action_time,
  CASE WHEN regexp_matches(visitor_localtime, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN visitor_localtime END AS visitor_localtime
FROM visits
