-- The profile of every column of both feeds.
WITH cells AS (
    SELECT 'bookings' AS table_name, column_name, cell
    FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM bookings)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hotel_weather', column_name, cell
    FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM hotel_weather)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT table_name, column_name, cell.type = 'VARCHAR' AS is_text,
        if(cell.type = 'DOUBLE' AND cell.value IN ('-0.0', '-nan'), cell.value[2:], cell.value)
            AS value
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(value, '[\s\v]*')), NULL) AS blank_count,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM typed GROUP BY table_name, column_name, is_text
