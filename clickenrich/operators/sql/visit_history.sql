SELECT *, lead(visit_last_action_time) OVER (PARTITION BY idvisit ORDER BY visit_last_action_time) AS valid_to
FROM (SELECT DISTINCT * FROM visits)
