-- Feed events delivered after a newer version of the same deal.
WITH e AS (SELECT DISTINCT ON (ReplayId) ReplayId, Id, SystemModstamp FROM opportunity_change),
s AS (
    SELECT *, max(SystemModstamp) OVER (PARTITION BY Id ORDER BY ReplayId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_seen
    FROM e
)
SELECT ReplayId, Id, SystemModstamp, newest_seen FROM s WHERE newest_seen > SystemModstamp
