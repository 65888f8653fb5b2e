-- Lead owner report where the incoming owner of a handover wins.
WITH owner AS (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL),
asg AS (
    SELECT Id, LeadId, CreatedDate, 1 AS slot, NewValue AS user_id FROM owner WHERE NewValue IS NOT NULL
    UNION ALL
    SELECT Id, LeadId, CreatedDate, 0 AS slot, OldValue AS user_id FROM owner WHERE OldValue IS NOT NULL
),
tagged AS (
    SELECT DISTINCT a.Id, a.LeadId, a.CreatedDate, a.slot, a.user_id, m.Team
    FROM asg a JOIN sales_member m ON m.Id = a.user_id WHERE m.Team IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY LeadId, Team ORDER BY CreatedDate DESC NULLS FIRST, Id DESC, slot DESC) AS rn
    FROM tagged
),
h AS (SELECT LeadId, Team, user_id FROM ranked WHERE rn = 1),
named AS (SELECT Id, Name FROM (SELECT Id, Name, row_number() OVER (PARTITION BY Id ORDER BY _ DESC) AS rn FROM sales_member) WHERE rn = 1),
leads AS (SELECT DISTINCT LeadId FROM owner)
SELECT l.LeadId, s.user_id AS SDROwner__c, o.user_id AS SalesOwner__c, a.user_id AS Admin,
       ns.Name AS SDR_Owner_Name, no.Name AS Sales_Owner_Name, na.Name AS Admin_Name
FROM leads l
LEFT JOIN h s ON s.LeadId = l.LeadId AND s.Team = 'SDR Owner'
LEFT JOIN h o ON o.LeadId = l.LeadId AND o.Team = 'Sales Owner'
LEFT JOIN h a ON a.LeadId = l.LeadId AND a.Team = 'Admin'
LEFT JOIN named ns ON ns.Id = s.user_id
LEFT JOIN named no ON no.Id = o.user_id
LEFT JOIN named na ON na.Id = a.user_id
