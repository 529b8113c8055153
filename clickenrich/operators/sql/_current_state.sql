-- Each visit's latest recorded state.
current_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idvisit ORDER BY visit_last_action_time DESC) AS rn FROM visits
  ) WHERE rn = 1
),
distinct_hit_rows AS (SELECT DISTINCT * FROM hits)
