WITH lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM flight_lines
    WHERE regexp_matches(file_name, '\.(csv|jsonl)$')
      AND line <> '' AND NOT starts_with(line, 'FlightDate')
), members AS (
    SELECT *, json_extract(doc, ['$.FlightDate', '$.Carrier', '$.FlightNum', '$.Origin', '$.Dest',
                                 '$.DepDelay', '$.ArrDelay', '$.Distance']) AS m
    FROM lines
), texts AS (
    SELECT line_id, file_name, list_transform(CASE
        WHEN file_name LIKE '%.csv' AND regexp_full_match(line || ',', '((("[^"]*")+|[^,"]*),){8}')
        THEN list_transform(regexp_extract_all(line || ',', '(("[^"]*")+|[^,"]*),', 1),
                            lambda t: if(t LIKE '"%', replace(t[2:-2], '""', '"'), t))
        WHEN file_name LIKE '%.jsonl' AND json_type(doc) = 'OBJECT'
         AND list_bool_and(list_transform(m, lambda v, i:
                 coalesce(v ->> '$', '') = '' OR (json_type(v) = 'VARCHAR') = (i <= 5)))
        THEN list_transform(m, lambda v: v ->> '$')
    END, lambda t: nullif(t, '')) AS f
    FROM members
), judged AS (
    SELECT *, coalesce(
        regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND try_cast(f[1] AS DATE) >= DATE '0001-01-01'
        AND f[2] || f[4] || f[5] IS NOT NULL
        AND list_bool_and(list_transform(f[6:8], lambda t: t IS NULL OR coalesce(
            regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(t AS DOUBLE)), false))), false) AS accepted,
        CASE WHEN accepted THEN f END AS v
    FROM texts
)
SELECT line_id, file_name, accepted, v[1]::DATE AS flight_date, v[2] AS carrier,
       v[3] AS flight_num, v[4] AS origin, v[5] AS dest, v[6]::DOUBLE AS dep_delay,
       v[7]::DOUBLE AS arr_delay, v[8]::DOUBLE AS distance
FROM judged
