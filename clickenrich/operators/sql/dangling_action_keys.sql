WITH
{current_state},
refs AS (
  SELECT 'url' AS role, idaction_url AS k FROM distinct_hit_rows
  UNION ALL SELECT 'page_title', idaction_name FROM distinct_hit_rows
  UNION ALL SELECT 'event_action', idaction_event_action FROM distinct_hit_rows
  UNION ALL SELECT 'event_category', idaction_event_category FROM distinct_hit_rows
  UNION ALL SELECT 'content_interaction', idaction_content_interaction FROM distinct_hit_rows
  UNION ALL SELECT 'content_name', idaction_content_name FROM distinct_hit_rows
  UNION ALL SELECT 'content_piece', idaction_content_piece FROM distinct_hit_rows
  UNION ALL SELECT 'content_target', idaction_content_target FROM distinct_hit_rows
  UNION ALL SELECT 'url_ref', idaction_url_ref FROM distinct_hit_rows
  UNION ALL SELECT 'name_ref', idaction_name_ref FROM distinct_hit_rows
  UNION ALL SELECT 'entry_name', visit_entry_idaction_name FROM current_state
  UNION ALL SELECT 'entry_url', visit_entry_idaction_url FROM current_state
  UNION ALL SELECT 'exit_name', visit_exit_idaction_name FROM current_state
  UNION ALL SELECT 'exit_url', visit_exit_idaction_url FROM current_state
),
roles(role, ord) AS (VALUES ('url', 0), ('page_title', 1), ('event_action', 2), ('event_category', 3),
  ('content_interaction', 4), ('content_name', 5), ('content_piece', 6), ('content_target', 7), ('url_ref', 8),
  ('name_ref', 9), ('entry_name', 10), ('entry_url', 11), ('exit_name', 12), ('exit_url', 13)),
flagged AS (
  SELECT r.role, r.k, r.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actions a WHERE a.idaction = r.k) AS dangling
  FROM refs r
)
SELECT ro.role,
  CAST(count(*) FILTER (WHERE f.dangling) AS BIGINT) AS dangling_rows,
  CAST(count(DISTINCT f.k) FILTER (WHERE f.dangling) AS BIGINT) AS dangling_keys,
  CAST(count(*) FILTER (WHERE f.role IS NOT NULL AND f.k IS NULL) AS BIGINT) AS null_rows
FROM roles ro LEFT JOIN flagged f USING (role)
GROUP BY ro.role, ro.ord ORDER BY ro.ord
