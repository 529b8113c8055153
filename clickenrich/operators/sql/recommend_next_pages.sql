WITH pages AS (SELECT idaction, name FROM actions WHERE type = 1),
moves AS (
  SELECT DISTINCT h.idvisit, a.idaction AS from_id, b.idaction AS to_id
  FROM hits h JOIN pages a ON a.idaction = h.idaction_url_ref JOIN pages b ON b.idaction = h.idaction_url
  WHERE a.idaction <> b.idaction
),
pairs AS (SELECT from_id, to_id, count(*) AS visits FROM moves GROUP BY ALL),
leaving AS (SELECT from_id, count(DISTINCT idvisit) AS leaving FROM moves GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY from_id ORDER BY visits DESC, to_id) AS rank FROM pairs)
SELECT r.from_id, CAST(r.rank AS INT) AS rank, r.to_id, a.name AS from_url, b.name AS to_url, r.visits,
       r.visits / l.leaving AS share
FROM ranked r JOIN leaving l USING (from_id) JOIN pages a ON a.idaction = r.from_id JOIN pages b ON b.idaction = r.to_id
WHERE r.rank <= 10
