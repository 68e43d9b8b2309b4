SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
GROUP BY word
