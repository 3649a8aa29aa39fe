-- The extremes, range and readings of each listing and month.
SELECT * FROM listing_months
