-- Each hotel id with the lowest id and the size of its group of listings.
SELECT * FROM relisted_groups
