-- The same result stated in DuckDB SQL, used to check the Spark job.
-- Left join on team, college and region; the month is not a key, duplicates multiply.
WITH l AS (
  SELECT parts[1] AS year_month, parts[2] AS college, parts[4] AS region, parts[5] AS team
  FROM (SELECT string_split(value, chr(1)) AS parts FROM roster_month_end) WHERE len(parts) >= 7
), r AS (
  SELECT parts[2] AS college, parts[4] AS region, parts[5] AS team
  FROM (SELECT string_split(value, chr(1)) AS parts FROM roster_month_detail) WHERE len(parts) >= 7
)
SELECT l.year_month, r.college
FROM l LEFT JOIN r ON l.team = r.team AND l.college = r.college AND l.region = r.region
WHERE l.college = '设计学院'
