-- Per lead: number, span and distinct new owners of its owner changes.
SELECT LeadId, count(*) AS n_changes, min(CreatedDate) AS first_change, max(CreatedDate) AS last_change,
       count(DISTINCT NewValue) AS n_new_owners
FROM (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL) GROUP BY 1
