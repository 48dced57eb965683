-- The same result stated in DuckDB SQL, used to check the Spark job.
-- After the whole text feed is read from the stored positions, each partition with records at or
-- after its start holds its largest offset + 1 for the group; other rows keep their values.
WITH stored AS (
  SELECT topic, "partition", coalesce("offset", 0) AS stored FROM offset_ledger
  WHERE groupid = 'offset_keeper' AND topic = 'text_feed'
), bounds AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM line_records
  WHERE topic = 'text_feed' GROUP BY ALL
), known AS (SELECT count(*) > 0 AS any_stored FROM stored),
starts AS (
  SELECT coalesce(b.topic, s.topic) AS topic, coalesce(b."partition", s."partition") AS "partition",
    CASE WHEN s.stored IS NOT NULL THEN s.stored WHEN k.any_stored THEN b.lo ELSE b.hi + 1 END AS start_offset
  FROM bounds b FULL JOIN stored s ON b.topic = s.topic AND b."partition" = s."partition", known k
), ranges AS (
  SELECT r.topic, r."partition", 'offset_keeper' AS groupid, max(r."offset") + 1 AS "offset"
  FROM line_records r JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition"
  WHERE r."offset" >= s.start_offset
  GROUP BY ALL
)
SELECT l.topic, l."partition", l.groupid, l."offset" FROM offset_ledger l
WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.topic = l.topic AND r."partition" = l."partition" AND r.groupid = l.groupid)
UNION ALL
SELECT * FROM ranges
