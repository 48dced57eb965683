-- The same result stated in DuckDB SQL, used to check the Spark job.
-- Values split at every space; empty pieces dropped; tabs stay inside words.
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(decode(value), ' ')) AS word
  FROM (SELECT DISTINCT topic, "partition", "offset", value FROM line_records)
  WHERE value IS NOT NULL
) WHERE word <> ''
GROUP BY ALL
