SELECT
    *,
    CASE WHEN regexp_full_match(date, ' *[0-9]{8} *') AND trim(date) >= '0001'
        THEN try_strptime(trim(date), '%Y%m%d')::DATE END AS service_date
FROM calendar_dates
