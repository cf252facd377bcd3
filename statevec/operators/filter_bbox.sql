-- Raw rows inside the capture box, bounds included, NaN and null dropped.
SELECT * FROM state_history
WHERE latitude BETWEEN 25 AND 50 AND NOT isnan(latitude)
  AND longitude BETWEEN -125 AND -65 AND NOT isnan(longitude)
