-- Moves between stages over each deal's versions in replay order.
WITH v AS (
    SELECT Id, StageName, SystemModstamp, 1 AS src, ReplayId FROM (SELECT DISTINCT ON (ReplayId) * FROM opportunity_change)
    UNION ALL
    SELECT Id, StageName, SystemModstamp, 0 AS src, -1 AS ReplayId FROM opportunity
),
o AS (
    SELECT Id, StageName AS to_stage,
        lag(StageName) OVER w AS from_stage, row_number() OVER w AS k
    FROM v WINDOW w AS (PARTITION BY Id ORDER BY SystemModstamp, src, ReplayId)
)
SELECT from_stage, to_stage, count(*) AS n_transitions, count(DISTINCT Id) AS n_deals
FROM o WHERE k > 1 AND from_stage IS DISTINCT FROM to_stage GROUP BY 1, 2
