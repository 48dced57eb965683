-- The same result stated in DuckDB SQL, used to check the Spark job.
SELECT source, line, CAST(len(string_split(line, chr(1))) AS INTEGER) AS field_count FROM (
  SELECT 'roster_month_end' AS source, value AS line FROM roster_month_end
  UNION ALL
  SELECT 'roster_month_detail' AS source, value AS line FROM roster_month_detail
) WHERE len(string_split(line, chr(1))) < 7
