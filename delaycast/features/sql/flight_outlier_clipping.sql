WITH each_flight AS (
    SELECT DISTINCT flight_id, dep_delay, distance FROM flights
), quartiles AS (
    SELECT quantile_disc(dep_delay, [0.25, 0.75]) FILTER (isfinite(dep_delay)) AS delay,
           quantile_disc(distance, [0.25, 0.75]) FILTER (isfinite(distance)) AS miles
    FROM each_flight
), bounds AS (
    SELECT delay[1] - 3 * (delay[2] - delay[1]) AS earliest,
           delay[2] + 3 * (delay[2] - delay[1]) AS latest,
           miles[1] - 3 * (miles[2] - miles[1]) AS shortest,
           miles[2] + 3 * (miles[2] - miles[1]) AS longest
    FROM quartiles
)
SELECT flight_id, dep_delay, distance,
       if(NOT isnan(dep_delay), least(greatest(dep_delay, earliest), latest), NULL)
           AS dep_delay_clipped,
       if(NOT isnan(distance), least(greatest(distance, shortest), longest), NULL)
           AS distance_clipped
FROM each_flight, bounds
