-- The extremes of each listing and month.
SELECT * EXCLUDE (max_diff, readings) FROM listing_months
