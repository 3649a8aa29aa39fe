-- The ten listing-months with the widest range.
SELECT id, name, address, year, month, max_diff, max_temp, min_temp
FROM listing_months
ORDER BY max_diff DESC NULLS LAST, id NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
    name NULLS FIRST, address NULLS FIRST
LIMIT 10
