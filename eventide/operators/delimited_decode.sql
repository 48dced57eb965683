-- The same result stated in DuckDB SQL, used to check the Spark job.
-- Lines split at every U+0001 keeping empty fields; lines with fewer than seven fields give no row.
SELECT parts[1] AS year_month, parts[2] AS college, parts[3] AS org_flow_type, parts[4] AS region,
       parts[5] AS team, parts[6] AS group_a, parts[7] AS employee_id
FROM (SELECT string_split(value, chr(1)) AS parts FROM roster_month_end)
WHERE len(parts) >= 7
