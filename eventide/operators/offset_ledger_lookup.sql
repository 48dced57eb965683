-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT topic, "partition", coalesce("offset", 0) AS "offset"
FROM offset_ledger WHERE groupid = 'offset_keeper' AND topic = 'text_feed'
