-- The same result stated in DuckDB SQL, used to check the Spark job.
WITH stored AS (
  SELECT topic, "partition", coalesce("offset", 0) AS stored FROM offset_ledger
  WHERE groupid = 'offset_keeper' AND topic = 'text_feed'
), bounds AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM line_records
  WHERE topic = 'text_feed' GROUP BY ALL
), known AS (SELECT count(*) > 0 AS any_stored FROM stored),
starts AS (
  SELECT coalesce(b.topic, s.topic) AS topic, coalesce(b."partition", s."partition") AS "partition",
    CASE WHEN s.stored IS NOT NULL THEN s.stored WHEN k.any_stored THEN b.lo ELSE b.hi + 1 END AS start_offset,
    CASE WHEN s.stored IS NOT NULL THEN 'ledger' WHEN k.any_stored THEN 'earliest' ELSE 'latest' END AS origin
  FROM bounds b FULL JOIN stored s ON b.topic = s.topic AND b."partition" = s."partition", known k
)
SELECT DISTINCT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM line_records r JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
