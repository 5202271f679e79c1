-- uses: members
WITH sources AS (
    SELECT 'members' AS source, (SELECT count(*) FROM members) AS row_count,
        count(*) FILTER (member_id IS NULL OR join_date IS NULL) > 0
            OR count(*) > count(DISTINCT (member_id, load_time)) AS failed
    FROM member_loads
    UNION ALL
    SELECT 'visits', count(*), count(*) FILTER (visit_id IS NULL OR member_id IS NULL) > 0
    FROM visit_loads
    UNION ALL
    SELECT 'transactions', count(*), count(*) FILTER (txn_id IS NULL OR member_id IS NULL) > 0
    FROM txn_loads
), models AS (
    SELECT unnest(['stg_', 'dim_']) || source AS model, unnest(['STG', 'CORE']) AS layer,
        row_count, failed
    FROM sources
    UNION ALL
    SELECT unnest(['member_profile', 'risk_level', 'risk_fact']), unnest(['CORE', 'MART', 'MART']),
        max(row_count) FILTER (source = 'members'), bool_or(failed)
    FROM sources
)
SELECT 'warn' AS mode, model, layer, 'built' AS status, row_count FROM models
UNION ALL
SELECT 'strict', model, layer, if(failed, 'skipped', 'built'), if(failed, NULL, row_count)
FROM models
