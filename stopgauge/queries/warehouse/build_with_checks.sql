-- uses: build_warehouse, quality_report, malformed_values
WITH RECURSIVE reads (relation, source) AS (
    SELECT 'fct_departures', unnest(['stg_stop_times', 'stg_trips', 'stg_calendar', 'stg_routes'])
    UNION ALL SELECT 'int_stop_buurt', unnest(['stg_stops', 'stg_buurten'])
    UNION ALL SELECT 'mart_service_level_by_stop', unnest(['fct_departures', 'stg_stops'])
    UNION ALL
    SELECT 'mart_service_level_by_buurt', unnest(['mart_service_level_by_stop', 'int_stop_buurt'])
),
judged AS (
    SELECT
        relation,
        row_count,
        (SELECT count(*) FROM quality_report WHERE relation = built.relation AND NOT passed)
            AS failed_checks,
        (SELECT coalesce(sum(occurrences), 0) FROM malformed_values WHERE relation = built.relation)
            ::BIGINT AS malformed_count
    FROM build_warehouse AS built
),
skipped AS (
    SELECT relation FROM reads
    WHERE source IN (SELECT relation FROM judged WHERE failed_checks + malformed_count > 0)
    UNION
    SELECT reads.relation FROM reads JOIN skipped ON source = skipped.relation
)
SELECT
    *,
    CASE
        WHEN relation IN (SELECT relation FROM skipped) THEN 'skipped'
        WHEN failed_checks + malformed_count > 0 THEN 'failed'
        ELSE 'passed'
    END AS status
FROM judged
