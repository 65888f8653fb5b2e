-- Owner changes left-joined to the roster on the new and on the old value.
SELECT h.Id, h.LeadId, h.CreatedDate, h.OldValue, h.NewValue, n.Team AS NewValueTeam, o.Team AS OldValueTeam
FROM (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId') h
LEFT JOIN sales_member n ON n.Id = h.NewValue
LEFT JOIN sales_member o ON o.Id = h.OldValue
