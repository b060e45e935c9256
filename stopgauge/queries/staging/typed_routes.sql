SELECT
    *,
    CASE WHEN regexp_full_match(route_type, ' *[+-]?[0-9]+ *')
        THEN try_cast(route_type AS INTEGER) END AS code,
    coalesce(MAP {2: 'rail', 3: 'bus'}[code], 'other') AS route_category
FROM routes
