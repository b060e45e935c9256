-- uses: dated_calendar
SELECT service_id, service_date FROM dated_calendar WHERE exception_type = '1'
