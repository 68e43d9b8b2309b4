WITH parsed AS (
    SELECT unnest(regexp_extract(
        line,
        '(?s)^([0-9.]+) \S+ (\S+) \[[A-Za-z0-9:/]+ [+-]\d{4}\] '
            || '"(.+?)" \d{3} (\d{1,18}|-) "[^"]+" "[^"]+"',
        ['address', 'account', 'asked', 'bytes']))
    FROM access_log
), keyed AS (
    SELECT *, address <> '' AND account <> '"-"' AS known FROM parsed
)
SELECT if(known, address, NULL) AS ip, if(known, account, NULL) AS user_name,
       if(known, asked, NULL) AS request, count(*) AS hits,
       sum(coalesce(try_cast(bytes AS BIGINT), 0))::BIGINT AS total_bytes
FROM keyed
GROUP BY ALL
