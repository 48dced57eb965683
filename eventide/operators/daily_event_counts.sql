-- The same result stated in DuckDB SQL over the record archive, used to check the Spark job.
-- Envelope rules: an empty value or a missing first element gives no event; a payload that is not
-- a JSON object, a non-array data member or a non-object element is malformed; time members must
-- be absent, null, or text in the accepted forms (converted to UTC).
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM event_records
), payloads AS (
  SELECT topic, "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload FROM records
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM payloads
), shaped AS (
  SELECT *,
    CASE
      WHEN payload IS NULL OR payload = '' THEN 'no_first_element'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.data') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
      WHEN json_type(j, '$.data') = 'ARRAY'
        AND NOT list_bool_and(list_transform(json_extract(j, '$.data[*]'), lambda e: json_type(e) IN ('OBJECT', 'NULL'))) THEN 'malformed'
      WHEN json_type(j, '$.data[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_first_element'
    END AS shape_reason,
    json_type(j, '$.data[0].event_time') AS et_type, json_extract_string(j, '$.data[0].event_time') AS et_text,
    json_type(j, '$.data[0].create_time') AS ct_type, json_extract_string(j, '$.data[0].create_time') AS ct_text,
    json_type(j, '$.data[0].update_time') AS ut_type, json_extract_string(j, '$.data[0].update_time') AS ut_text,
    json_extract_string(j, '$.data[0].event_theme') AS event_theme,
    json_extract_string(j, '$.data[0].event_id') AS event_id,
    json_extract_string(j, '$.data[0].extend7') AS extend7,
    json_extract_string(j, '$.data[0].event_target_spare1') AS event_target_spare1,
    json_extract_string(j, '$.data[0].event_target_spare2') AS event_target_spare2
  FROM parsed
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(et_text, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
      THEN try_cast(substr(et_text, 1, 10) || ' ' || substr(et_text, 12, 8) AS TIMESTAMP)
        + to_microseconds(coalesce(try_cast(rpad(regexp_extract(substr(et_text, 20), '^\.(\d+)', 1), 6, '0') AS BIGINT), 0))
        - to_minutes(coalesce(CASE WHEN regexp_extract(substr(et_text, 20), '([+-])(\d\d):(\d\d)$', 1) = '-' THEN -1 ELSE 1 END
            * (try_cast(regexp_extract(substr(et_text, 20), '([+-])(\d\d):(\d\d)$', 2) AS BIGINT) * 60
               + try_cast(regexp_extract(substr(et_text, 20), '([+-])(\d\d):(\d\d)$', 3) AS BIGINT)), 0))
    END AS event_time,
    CASE WHEN regexp_full_match(ct_text, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
      THEN try_cast(substr(ct_text, 1, 10) || ' ' || substr(ct_text, 12, 8) AS TIMESTAMP)
        + to_microseconds(coalesce(try_cast(rpad(regexp_extract(substr(ct_text, 20), '^\.(\d+)', 1), 6, '0') AS BIGINT), 0))
        - to_minutes(coalesce(CASE WHEN regexp_extract(substr(ct_text, 20), '([+-])(\d\d):(\d\d)$', 1) = '-' THEN -1 ELSE 1 END
            * (try_cast(regexp_extract(substr(ct_text, 20), '([+-])(\d\d):(\d\d)$', 2) AS BIGINT) * 60
               + try_cast(regexp_extract(substr(ct_text, 20), '([+-])(\d\d):(\d\d)$', 3) AS BIGINT)), 0))
    END AS create_time,
    CASE WHEN regexp_full_match(ut_text, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
      THEN try_cast(substr(ut_text, 1, 10) || ' ' || substr(ut_text, 12, 8) AS TIMESTAMP)
        + to_microseconds(coalesce(try_cast(rpad(regexp_extract(substr(ut_text, 20), '^\.(\d+)', 1), 6, '0') AS BIGINT), 0))
        - to_minutes(coalesce(CASE WHEN regexp_extract(substr(ut_text, 20), '([+-])(\d\d):(\d\d)$', 1) = '-' THEN -1 ELSE 1 END
            * (try_cast(regexp_extract(substr(ut_text, 20), '([+-])(\d\d):(\d\d)$', 2) AS BIGINT) * 60
               + try_cast(regexp_extract(substr(ut_text, 20), '([+-])(\d\d):(\d\d)$', 3) AS BIGINT)), 0))
    END AS update_time
  FROM shaped
), decoded AS (
  SELECT *,
    CASE
      WHEN shape_reason IS NOT NULL THEN shape_reason
      WHEN (et_type IS NOT NULL AND et_type <> 'NULL' AND (et_type <> 'VARCHAR' OR event_time IS NULL))
        OR (ct_type IS NOT NULL AND ct_type <> 'NULL' AND (ct_type <> 'VARCHAR' OR create_time IS NULL))
        OR (ut_type IS NOT NULL AND ut_type <> 'NULL' AND (ut_type <> 'VARCHAR' OR update_time IS NULL)) THEN 'bad_timestamp'
    END AS reason
  FROM timed
)
SELECT CAST(event_time AS DATE) AS event_date, event_theme, event_id, count(*) AS count
FROM decoded
WHERE reason IS NULL AND event_time IS NOT NULL
GROUP BY ALL
