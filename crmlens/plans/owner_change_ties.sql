-- Owner changes of one lead sharing a timestamp.
SELECT LeadId, CreatedDate, count(*) AS n_rows, count(DISTINCT NewValue) AS n_new_values
FROM (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL AND CreatedDate IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2
