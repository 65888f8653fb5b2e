-- Deals whose stage matches a standard stage only after trimming and ignoring case.
WITH s(stage) AS (VALUES ('Prospecting'), ('Qualification'), ('Needs Analysis'), ('Proposal'), ('Negotiation'),
                         ('Closed Won'), ('Closed Lost'))
SELECT o.Id, o.StageName, s.stage AS canonical_stage
FROM opportunity o JOIN s ON lower(trim(o.StageName)) = lower(s.stage)
WHERE o.StageName NOT IN (SELECT stage FROM s)
