-- uses: service_by_stop
SELECT DISTINCT stop_id, departures_per_week FROM service_by_stop WHERE stop_id IS NOT NULL
