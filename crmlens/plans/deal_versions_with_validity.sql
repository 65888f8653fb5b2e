-- Every version of every deal with its time of validity.
WITH feed AS (SELECT DISTINCT ON (ReplayId) * FROM opportunity_change),
version AS (
    SELECT *, -1 AS place, false AS gone FROM opportunity
    UNION ALL BY NAME
    SELECT * EXCLUDE (ReplayId, IsDeleted, ChangeType), ReplayId AS place, coalesce(IsDeleted, false) AS gone FROM feed
),
ordered AS (SELECT *, lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp, place) AS valid_to FROM version)
SELECT Id, SystemModstamp AS valid_from, valid_to, * EXCLUDE (Id, SystemModstamp, valid_to, place, gone)
FROM ordered WHERE NOT gone AND valid_to IS DISTINCT FROM SystemModstamp
