-- uses: times_in_seconds
SELECT
    stop_times.*,
    CASE WHEN regexp_full_match(stop_sequence, ' *[+-]?[0-9]+ *')
        THEN try_cast(stop_sequence AS INTEGER) END AS number,
    arrives.seconds AS arrival,
    departs.seconds AS departure
FROM stop_times
LEFT JOIN times_in_seconds AS arrives ON arrives.text = arrival_time
LEFT JOIN times_in_seconds AS departs ON departs.text = departure_time
