-- Every raw row with the UTC calendar date of its snapshot.
SELECT *, DATE '1970-01-01' + (snapshot_time // 86400)::INTEGER AS snapshot_date
FROM state_history
