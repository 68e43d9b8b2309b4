WITH parsed AS (
    SELECT unnest(regexp_extract(
        line,
        '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ '
            || '\[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d) ([+-])(\d\d)([0-5]\d)\]',
        ['address', 'clock', 'sign', 'hh', 'mm']))
    FROM access_log
), typed AS (
    SELECT try_cast(string_split(address, '.') AS INT[]) AS octets,
           try_strptime(clock, '%d/%b/%Y:%H:%M:%S')
               - to_minutes(try_cast(sign || hh AS INT) * 60 + try_cast(sign || mm AS INT)) AS utc
    FROM parsed
)
SELECT format('{}.{}.{}.0/20', octets[1], octets[2], octets[3] // 16 * 16) AS subnet,
       date_trunc('hour', utc) AS hour_start, count(*) AS hits, count(DISTINCT octets) AS addresses
FROM typed
WHERE utc IS NOT NULL AND list_max(octets) <= 255
GROUP BY ALL
