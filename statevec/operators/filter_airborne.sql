-- Clean rows of aircraft in the air.
SELECT * FROM clean_observations WHERE on_ground = false
