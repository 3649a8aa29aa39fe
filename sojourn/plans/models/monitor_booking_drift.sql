-- Each month's distance from the bookings before 2024, comparing shares at every value of either.
WITH periods AS (
    SELECT DISTINCT *, if(booked_at < TIMESTAMPTZ '2024-01-01 00:00:00Z', 'baseline',
        strftime(make_timestamp(epoch_us(booked_at)), '%Y-%m')) AS period
    FROM bookings WHERE booked_at IS NOT NULL
),
features AS (
    SELECT period, false AS is_amount, NULL::DOUBLE AS amount,
        unnest(['channel', 'user_country', 'is_mobile', 'is_package', 'hotel_id']) AS feature,
        unnest([channel, user_country, is_mobile::VARCHAR, is_package::VARCHAR, hotel_id::VARCHAR])
            AS category
    FROM periods
    UNION ALL
    SELECT period, true, unnest([distance_km, srch_adults_cnt, srch_children_cnt, srch_rm_cnt]),
        unnest(['distance_km', 'srch_adults_cnt', 'srch_children_cnt', 'srch_rm_cnt']), NULL
    FROM periods
),
counts AS (
    SELECT m.period AS booking_month, feature, is_amount, category, amount,
        count(*) FILTER (f.period = m.period AND (isfinite(amount) OR NOT is_amount)) AS own,
        count(*) FILTER (f.period <> m.period AND (isfinite(amount) OR NOT is_amount)) AS base
    FROM (SELECT DISTINCT period FROM periods WHERE period <> 'baseline') m
    JOIN features f ON f.period IN (m.period, 'baseline')
    GROUP BY ALL
),
shares AS (
    SELECT *, (sum(own) OVER whole)::BIGINT AS month_values,
        (sum(base) OVER whole)::BIGINT AS baseline_values,
        sum(own) OVER rising AS own_up_to, sum(base) OVER rising AS base_up_to
    FROM counts
    WINDOW whole AS (PARTITION BY booking_month, feature),
        rising AS (PARTITION BY booking_month, feature ORDER BY amount)
)
SELECT booking_month, feature, month_values, baseline_values,
    CASE WHEN month_values = 0 OR baseline_values = 0 THEN NULL
        WHEN is_amount THEN max(abs(own_up_to / month_values - base_up_to / baseline_values))
        ELSE sum(abs(own / month_values - base / baseline_values)) / 2 END AS drift
FROM shares GROUP BY booking_month, feature, month_values, baseline_values, is_amount
