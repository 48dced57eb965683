-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM event_records)
