WITH likes AS (
    SELECT DISTINCT user_id, airport FROM reviews
    WHERE user_id IS NOT NULL AND airport IS NOT NULL AND isfinite(rating) AND rating > 2.5
), ranking AS (
    SELECT airport, row_number() OVER (ORDER BY count(*) DESC, airport) AS place,
           count(*) OVER () AS airports
    FROM likes GROUP BY airport
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS nth
    FROM likes JOIN ranking USING (airport)
), users AS (
    SELECT k, airports, least(k, airports) AS listed, count(*) AS liked,
           count(*) FILTER (place <= k) AS hits, sum(if(place <= k, nth / place, 0)) AS precisions,
           sum(if(place <= k, 1 / log2(place + 1), 0)) AS gain,
           sum(if(nth <= k, 1 / log2(nth + 1), 0)) AS best_gain
    FROM (SELECT *, unnest([1, 3, 5]) AS k FROM placed)
    GROUP BY k, airports, user_id
)
SELECT k, avg(hits / k) AS precision_at_k, avg(hits / liked) AS recall_at_k,
       avg(precisions / least(k, liked)) AS map_at_k, avg(gain / best_gain) AS ndcg_at_k,
       avg((hits = liked AND hits = listed)::INT) AS subset_accuracy,
       avg((listed + liked - 2 * hits) / airports) AS hamming_loss,
       2 * sum(hits) / sum(listed + liked) AS micro_f1
FROM users
GROUP BY k
