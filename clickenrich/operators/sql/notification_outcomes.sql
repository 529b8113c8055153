WITH
{parsed_messages},
docs AS (
  SELECT p.msg_id, p.reason, count(k.idlink_va) AS n
  FROM parsed_messages p LEFT JOIN hit_keys k ON k.kafka_push_uuid = p.uuid
  GROUP BY p.msg_id, p.reason
),
labelled AS (
  SELECT coalesce(reason, CASE WHEN n = 0 THEN 'unmatched' ELSE 'matched' END) AS outcome, n FROM docs
),
outcomes(outcome, ord) AS (VALUES ('empty', 0), ('malformed', 1), ('missing_uuid', 2), ('unmatched', 3), ('matched', 4))
SELECT o.outcome, CAST(count(l.outcome) AS BIGINT) AS messages, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS documents
FROM outcomes o LEFT JOIN labelled l USING (outcome)
GROUP BY o.outcome, o.ord ORDER BY o.ord
