-- Owner changes unpivoted: slot 0 the new value, slot 1 the old value.
WITH owner AS (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL)
SELECT Id, 0 AS slot, LeadId, CreatedDate, NewValue AS user_id FROM owner WHERE NewValue IS NOT NULL
UNION ALL
SELECT Id, 1 AS slot, LeadId, CreatedDate, OldValue AS user_id FROM owner WHERE OldValue IS NOT NULL
