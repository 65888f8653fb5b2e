-- Who held each lead as SDR and as sales owner when it was converted.
WITH conversion AS (
    SELECT DISTINCT ON (Id) Id, LeadId, CreatedDate FROM lead_history
    WHERE Field = 'leadConverted' AND LeadId IS NOT NULL AND CreatedDate IS NOT NULL
),
owner AS (
    SELECT DISTINCT ON (Id) Id, LeadId, CreatedDate, NewValue, OldValue FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL
),
asg AS (
    SELECT LeadId, CreatedDate, Id, unnest([1, 0]) AS slot, unnest([NewValue, OldValue]) AS user_id FROM owner
),
held AS (
    SELECT c.Id, m.Team, a.user_id
    FROM conversion c JOIN asg a ON a.LeadId = c.LeadId AND a.CreatedDate <= c.CreatedDate
    JOIN (SELECT DISTINCT Id, Team FROM sales_member) m ON m.Id = a.user_id
    QUALIFY row_number() OVER (PARTITION BY c.Id, m.Team ORDER BY a.CreatedDate DESC, a.Id DESC, slot DESC) = 1
),
named AS (SELECT Id, arg_max(Name, _) AS Name FROM (SELECT Id, _, [Name] AS Name FROM sales_member) GROUP BY Id)
SELECT c.Id, c.LeadId, c.CreatedDate AS converted_at, s.user_id AS SDROwner__c, o.user_id AS SalesOwner__c,
       ns.Name[1] AS SDR_Owner_Name, no.Name[1] AS Sales_Owner_Name
FROM conversion c
LEFT JOIN held s ON s.Id = c.Id AND s.Team = 'SDR Owner'
LEFT JOIN held o ON o.Id = c.Id AND o.Team = 'Sales Owner'
LEFT JOIN named ns ON ns.Id = s.user_id
LEFT JOIN named no ON no.Id = o.user_id
