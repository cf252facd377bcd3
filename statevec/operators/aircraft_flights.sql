-- Flights: runs of airborne sightings at most an hour apart, per aircraft.
WITH seen AS (
  SELECT *, row_number() OVER w AS turn,
         lag(event_time) OVER w AS t0, lag(on_ground) OVER w AS g0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
         lead(event_time) OVER w AS t1, lead(on_ground) OVER w AS g1
  FROM clean_observations WHERE event_time IS NOT NULL AND on_ground IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY event_time, on_ground, latitude NULLS FIRST, longitude NULLS FIRST, callsign NULLS FIRST)
), marked AS (
  SELECT *, coalesce(NOT g0 AND event_time - t0 <= INTERVAL 60 MINUTE, false) AS goes_on FROM seen
), airborne AS (
  SELECT *, sum(CASE WHEN NOT goes_on THEN 1 ELSE 0 END) OVER (PARTITION BY icao24 ORDER BY turn) AS flight
  FROM marked WHERE NOT on_ground
)
SELECT icao24, min(event_time) AS started_at, max(event_time) AS ended_at,
       arg_min(callsign, turn) FILTER (WHERE callsign IS NOT NULL) AS callsign,
       count(*) AS observations,
       first(latitude ORDER BY turn) AS start_latitude, first(longitude ORDER BY turn) AS start_longitude,
       last(latitude ORDER BY turn) AS end_latitude, last(longitude ORDER BY turn) AS end_longitude,
       round(coalesce(sum(CASE WHEN goes_on THEN 2 * 6371 * asin(sqrt(least(1,
         pow(sin(radians(latitude - lat0) / 2), 2)
         + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2)))) END), 0), 6) AS distance_km,
       first(coalesce(g0 AND event_time - t0 <= INTERVAL 60 MINUTE, false) ORDER BY turn) AS took_off,
       last(coalesce(g1 AND t1 - event_time <= INTERVAL 60 MINUTE, false) ORDER BY turn) AS landed
FROM airborne GROUP BY icao24, flight
