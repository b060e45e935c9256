SELECT text, parts[1]::INTEGER * 3600 + parts[2]::INTEGER * 60 + parts[3]::INTEGER AS seconds
FROM (
    SELECT text, regexp_extract_all(text, '[0-9]{1,4}') AS parts
    FROM (SELECT DISTINCT unnest([arrival_time, departure_time]) AS text FROM stop_times)
    WHERE regexp_full_match(text, ' *[0-9]{1,4}:[0-9]{1,4}:[0-9]{1,4} *')
)
