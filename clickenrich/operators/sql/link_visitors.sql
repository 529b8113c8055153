WITH RECURSIVE
everyone AS (
  SELECT DISTINCT ('0x' || hex(idvisitor))::UBIGINT AS id
  FROM (SELECT idvisitor FROM hits UNION ALL SELECT idvisitor FROM visits)
  WHERE octet_length(idvisitor) BETWEEN 1 AND 8
),
logins AS (
  SELECT DISTINCT ('0x' || hex(idvisitor))::UBIGINT AS id, lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS login
  FROM visits WHERE octet_length(idvisitor) BETWEEN 1 AND 8
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM logins a JOIN logins b ON a.login = b.login AND a.login != ''),
reached AS (
  SELECT id, id AS other FROM everyone
  UNION
  SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT CAST(id AS VARCHAR) AS idvisitor, CAST(min(other) AS VARCHAR) AS person_id, count(*) AS visitors
FROM reached GROUP BY id
