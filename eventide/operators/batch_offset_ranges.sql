-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS record_count
FROM (SELECT DISTINCT topic, "partition", "offset" FROM line_records)
GROUP BY ALL
