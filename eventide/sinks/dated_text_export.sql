-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT value FROM roster_month_end
