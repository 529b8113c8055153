WITH
{current_state},
done AS (
  SELECT *, CASE WHEN octet_length(idvisitor) BETWEEN 1 AND 8 THEN CAST(('0x' || hex(idvisitor))::UBIGINT AS VARCHAR) END AS visitor
  FROM distinct_hit_rows
)
SELECT visitor AS idvisitor, min(server_time) AS first_seen, max(server_time) AS last_seen,
       count(DISTINCT CAST(server_time AS DATE)) AS active_days, count(*) AS hits, count(DISTINCT d.idvisit) AS visits,
       count(DISTINCT idaction_url) AS urls, count(idaction_event_category) AS events,
       CAST(coalesce(sum(time_spent), 0) AS BIGINT) AS time_spent,
       count(DISTINCT CASE WHEN s.visit_goal_converted = 1 THEN d.idvisit END) AS converted_visits
FROM done d LEFT JOIN current_state s ON s.idvisit = d.idvisit
WHERE visitor IS NOT NULL
GROUP BY visitor
