-- Leads each SDR ends up owning, from the lead owner report.
WITH owner AS (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL),
asg AS (
    SELECT Id, LeadId, CreatedDate, 0 AS slot, NewValue AS user_id FROM owner WHERE NewValue IS NOT NULL
    UNION ALL
    SELECT Id, LeadId, CreatedDate, 1 AS slot, OldValue AS user_id FROM owner WHERE OldValue IS NOT NULL
),
tagged AS (
    SELECT DISTINCT a.*, m.Team FROM asg a JOIN sales_member m ON m.Id = a.user_id WHERE m.Team = 'SDR Owner'
),
h AS (SELECT LeadId, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY LeadId ORDER BY CreatedDate DESC NULLS FIRST, Id DESC, slot DESC) AS rn
    FROM tagged) WHERE rn = 1),
named AS (SELECT Id, Name FROM (SELECT Id, Name, row_number() OVER (PARTITION BY Id ORDER BY _ DESC) AS rn FROM sales_member) WHERE rn = 1)
SELECT h.user_id AS SDROwner__c, n.Name AS name, count(*) AS n_leads
FROM h LEFT JOIN named n ON n.Id = h.user_id GROUP BY 1, 2
