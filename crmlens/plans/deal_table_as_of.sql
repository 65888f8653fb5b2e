-- The deal table as it stood at 2026-12-15 00:00:00.
WITH v AS (
    SELECT * EXCLUDE (ReplayId, IsDeleted, ChangeType), ReplayId, COALESCE(IsDeleted, false) AS IsDeleted, 1 AS src
    FROM opportunity_change
    UNION ALL BY NAME
    SELECT *, CAST(NULL AS BIGINT) AS ReplayId, false AS IsDeleted, 0 AS src FROM opportunity
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, src DESC, COALESCE(ReplayId, -1) DESC) AS rn
    FROM v WHERE SystemModstamp <= TIMESTAMP '2026-12-15 00:00:00'
)
SELECT * EXCLUDE (ReplayId, IsDeleted, src, rn) FROM ranked WHERE rn = 1 AND NOT IsDeleted
