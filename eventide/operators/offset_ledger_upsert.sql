-- The same result stated in DuckDB SQL, used to check the Spark job.
-- Each range of the batch replaces (or inserts) the group's row; other rows keep their values.
WITH ranges AS (
  SELECT topic, "partition", 'offset_keeper' AS groupid, max("offset") + 1 AS "offset"
  FROM line_records GROUP BY topic, "partition"
)
SELECT l.topic, l."partition", l.groupid, l."offset" FROM offset_ledger l
WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.topic = l.topic AND r."partition" = l."partition" AND r.groupid = l.groupid)
UNION ALL
SELECT * FROM ranges
