-- The final holder of every roster team slot each lead's assignments reach.
WITH owner AS (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL),
asg AS (
    SELECT Id, LeadId, CreatedDate, 0 AS slot, NewValue AS user_id FROM owner WHERE NewValue IS NOT NULL
    UNION ALL
    SELECT Id, LeadId, CreatedDate, 1 AS slot, OldValue AS user_id FROM owner WHERE OldValue IS NOT NULL
),
tagged AS (
    SELECT DISTINCT a.*, m.Team FROM asg a JOIN sales_member m ON m.Id = a.user_id WHERE m.Team IS NOT NULL
)
SELECT LeadId, Team, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadId, Team ORDER BY CreatedDate DESC NULLS FIRST, Id DESC, slot DESC) AS rn
    FROM tagged
) WHERE rn = 1
