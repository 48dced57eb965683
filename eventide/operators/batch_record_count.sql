-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT count(*) AS record_count FROM (SELECT DISTINCT topic, "partition", "offset" FROM line_records)
