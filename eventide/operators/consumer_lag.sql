-- The same result stated in DuckDB SQL, used to check the Spark job.
WITH stored AS (
  SELECT topic, "partition", coalesce("offset", 0) AS stored FROM offset_ledger
  WHERE groupid = 'rt_counter' AND topic = 'app_events'
), bounds AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM event_records
  WHERE topic = 'app_events' GROUP BY ALL
), known AS (SELECT count(*) > 0 AS any_stored FROM stored),
starts AS (
  SELECT coalesce(b.topic, s.topic) AS topic, coalesce(b."partition", s."partition") AS "partition",
    CASE WHEN s.stored IS NOT NULL THEN s.stored WHEN k.any_stored THEN b.lo ELSE b.hi + 1 END AS start_offset,
    CASE WHEN s.stored IS NOT NULL THEN 'ledger' WHEN k.any_stored THEN 'earliest' ELSE 'latest' END AS origin
  FROM bounds b FULL JOIN stored s ON b.topic = s.topic AND b."partition" = s."partition", known k
)
SELECT s.topic, s."partition", s.start_offset, p.end_offset, coalesce(p.behind, 0) AS records_behind
FROM starts s LEFT JOIN (
  SELECT r.topic, r."partition", max(r."offset") + 1 AS end_offset, count(*) FILTER (WHERE r."offset" >= s2.start_offset) AS behind
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM event_records) r JOIN starts s2 ON r.topic = s2.topic AND r."partition" = s2."partition"
  GROUP BY ALL
) p ON s.topic = p.topic AND s."partition" = p."partition"
