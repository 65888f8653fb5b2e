-- Owner changes and touched leads per month and change kind.
SELECT CAST(date_trunc('month', CreatedDate) AS DATE) AS month, Field, count(*) AS n_changes,
       count(DISTINCT LeadId) AS n_leads
FROM (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId') GROUP BY 1, 2
