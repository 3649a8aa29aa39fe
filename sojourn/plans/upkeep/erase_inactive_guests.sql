-- The bookings, without the personal data of users who have no row from 2024 on.
WITH dated AS (
    SELECT b.*, coalesce(booked_at >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
        OR i.strict_date >= '2024-01-01' OR o.strict_date >= '2024-01-01', false) AS recent
    FROM bookings b LEFT JOIN dates i ON srch_ci = i.text LEFT JOIN dates o ON srch_co = o.text
)
SELECT * EXCLUDE (recent) REPLACE (
    if(erased, NULL, user_id) AS user_id, if(erased, NULL, user_country) AS user_country,
    if(erased, NULL, distance_km) AS distance_km, if(erased, NULL, guest_note) AS guest_note)
FROM (
    SELECT *, NOT if(user_id IS NULL, recent, bool_or(recent) OVER (PARTITION BY user_id)) AS erased
    FROM dated)
