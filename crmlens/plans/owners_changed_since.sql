-- Leads and teams whose last holder differs from that before 2026-07-01.
WITH owner AS (
    SELECT DISTINCT ON (Id) Id, LeadId, CreatedDate, NewValue, OldValue FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL
),
asg AS (
    SELECT LeadId, CreatedDate, Id, unnest([0, 1]) AS slot, unnest([NewValue, OldValue]) AS user_id FROM owner
),
tagged AS (
    SELECT a.*, m.Team FROM asg a JOIN (SELECT DISTINCT Id, Team FROM sales_member) m ON m.Id = a.user_id
    WHERE m.Team IN ('SDR Owner', 'Sales Owner', 'Admin')
),
latest AS (
    SELECT LeadId, Team, user_id FROM tagged
    QUALIFY row_number() OVER (PARTITION BY LeadId, Team ORDER BY CreatedDate DESC NULLS FIRST, Id DESC, slot DESC) = 1
),
earlier AS (
    SELECT LeadId, Team, user_id FROM tagged WHERE CreatedDate < '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY LeadId, Team ORDER BY CreatedDate DESC, Id DESC, slot DESC) = 1
),
named AS (SELECT Id, arg_max(Name, _) AS Name FROM (SELECT Id, _, [Name] AS Name FROM sales_member) GROUP BY Id)
SELECT LeadId, Team, e.user_id AS old_owner, l.user_id AS new_owner, ne.Name[1] AS old_name, nl.Name[1] AS new_name
FROM earlier e FULL JOIN latest l USING (LeadId, Team)
LEFT JOIN named ne ON ne.Id = e.user_id
LEFT JOIN named nl ON nl.Id = l.user_id
WHERE e.user_id IS DISTINCT FROM l.user_id
