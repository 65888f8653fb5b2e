-- Assigned owner values with no exact roster id.
WITH owner AS (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL),
asg AS (
    SELECT Id, 0 AS slot, LeadId, NewValue AS user_id FROM owner WHERE NewValue IS NOT NULL
    UNION ALL
    SELECT Id, 1 AS slot, LeadId, OldValue AS user_id FROM owner WHERE OldValue IS NOT NULL
)
SELECT user_id, count(*) AS n_assignments, count(DISTINCT LeadId) AS n_leads
FROM asg WHERE user_id NOT IN (SELECT Id FROM sales_member)
GROUP BY 1
