-- Owner values cut to 15 characters, matched to users and roster ids by their first 15 characters.
WITH owner AS (
    SELECT DISTINCT ON (Id) * FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL
),
asg AS (
    SELECT Id, 0 AS slot, LeadId, NewValue AS v FROM owner WHERE NewValue IS NOT NULL
    UNION ALL SELECT Id, 1, LeadId, OldValue FROM owner WHERE OldValue IS NOT NULL
),
short AS (SELECT v, count(*) AS n_assignments, count(DISTINCT LeadId) AS n_leads FROM asg WHERE length(v) = 15 GROUP BY v)
SELECT s.v AS user_id, u.Id AS full_id, u.Name AS user_name,
       EXISTS (SELECT 1 FROM sales_member m WHERE length(m.Id) = 18 AND substr(m.Id, 1, 15) = s.v) AS on_roster,
       s.n_assignments, s.n_leads
FROM short s LEFT JOIN crm_user u ON substr(u.Id, 1, 15) = s.v
