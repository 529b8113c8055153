WITH
{current_state},
firsts AS (SELECT idvisit, arg_min(hex(idvisitor), idlink_va) AS id, min(server_time) AS started, max(server_time) AS ended,
                  count(*) AS hits FROM distinct_hit_rows GROUP BY idvisit),
spans AS (SELECT idvisit, CAST(('0x' || id)::UBIGINT AS VARCHAR) AS idvisitor, started, ended, hits
          FROM firsts WHERE length(id) BETWEEN 2 AND 16),
log AS (SELECT max(server_time) AS log_end FROM hits),
seen AS (SELECT s.idvisitor, h.server_time FROM distinct_hit_rows h JOIN spans s USING (idvisit)),
earlier AS (SELECT s.idvisit, count(h.server_time) AS earlier_hits, max(h.server_time) AS last_seen
            FROM spans s LEFT JOIN seen h ON h.idvisitor = s.idvisitor AND h.server_time < s.started GROUP BY s.idvisit),
others AS (SELECT s.idvisit, count(*) FILTER (o.started < s.started) AS earlier_visits,
                  coalesce(bool_or(o.started > s.ended AND o.started <= s.ended + INTERVAL 7 DAY), false) AS back
           FROM spans s LEFT JOIN spans o ON o.idvisitor = s.idvisitor AND o.idvisit <> s.idvisit GROUP BY s.idvisit),
goals AS (SELECT s.idvisitor, min(v.visit_last_action_time) AS at FROM visits v JOIN spans s USING (idvisit)
          WHERE v.visit_goal_converted = 1 GROUP BY s.idvisitor)
SELECT s.idvisit, s.idvisitor, s.started, s.ended, s.hits, o.earlier_visits, e.earlier_hits, e.last_seen,
       coalesce(g.at <= s.ended, false) AS converted,
       CASE WHEN s.ended + INTERVAL 7 DAY <= log.log_end THEN o.back END AS returned
FROM spans s JOIN earlier e USING (idvisit) JOIN others o USING (idvisit) LEFT JOIN goals g USING (idvisitor), log
