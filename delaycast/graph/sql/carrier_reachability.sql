WITH RECURSIVE legs AS (
    SELECT DISTINCT carrier, origin, dest FROM flights WHERE carrier || origin || dest IS NOT NULL
), chains AS (
    SELECT * FROM legs
    UNION
    SELECT c.carrier, c.origin, l.dest
    FROM chains c JOIN legs l ON l.carrier = c.carrier AND l.origin = c.dest
)
SELECT * FROM chains
