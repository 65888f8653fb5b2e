-- Leads whose owner fields differ from the last holders in the change log.
WITH owner AS (
    SELECT DISTINCT ON (Id) * FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL
),
asg AS (
    SELECT LeadId, CreatedDate, Id, unnest([0, 1]) AS slot, unnest([NewValue, OldValue]) AS user_id FROM owner
),
held AS (
    SELECT a.LeadId, m.Team, a.user_id FROM asg a JOIN (SELECT DISTINCT Id, Team FROM sales_member) m ON m.Id = a.user_id
    QUALIFY row_number() OVER (PARTITION BY a.LeadId, m.Team ORDER BY a.CreatedDate DESC NULLS FIRST, a.Id DESC, slot DESC) = 1
),
own AS (
    SELECT LeadId, Lead.SDROwner__c AS sdr, Lead.SalesOwner__c AS sales FROM owner
    QUALIFY row_number() OVER (PARTITION BY LeadId ORDER BY CreatedDate DESC NULLS FIRST, Id DESC) = 1
)
SELECT c.LeadId, s.user_id AS SDROwner__c, o.user_id AS SalesOwner__c, c.sdr AS crm_SDROwner__c, c.sales AS crm_SalesOwner__c
FROM own c
LEFT JOIN held s ON s.LeadId = c.LeadId AND s.Team = 'SDR Owner'
LEFT JOIN held o ON o.LeadId = c.LeadId AND o.Team = 'Sales Owner'
WHERE (s.user_id IS NOT NULL AND s.user_id IS DISTINCT FROM c.sdr) OR (o.user_id IS NOT NULL AND o.user_id IS DISTINCT FROM c.sales)
