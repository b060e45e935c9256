-- uses: typed_calls
SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY number) AS position
FROM (
    SELECT trip_id, number, stop_id, arrival, departure
    FROM typed_calls
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, number ORDER BY stop_id, departure NULLS LAST, arrival NULLS LAST
    ) = 1
)
