SELECT *
FROM (
    SELECT
        buurtcode, buurtnaam, wijkcode, gemeentecode, gemeentenaam,
        CASE WHEN regexp_full_match(aantal_inwoners, ' *[+-]?[0-9]+ *')
            THEN try_cast(aantal_inwoners AS INTEGER) END AS aantal_inwoners,
        try_cast(center_lon AS DOUBLE) AS lon,
        try_cast(center_lat AS DOUBLE) AS lat
    FROM zone_centres
)
WHERE aantal_inwoners IS NOT NULL AND abs(lon) <= 179 AND abs(lat) <= 89
