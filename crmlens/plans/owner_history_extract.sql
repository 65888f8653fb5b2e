-- Owner changes by id, one per history Id, with the lead's owner fields.
SELECT Id, LeadId, Field, OldValue, NewValue, DataType, CreatedById, CreatedDate,
       Lead.SDROwner__c AS Lead_SDROwner__c, Lead.SalesOwner__c AS Lead_SalesOwner__c,
       Lead.OwnerId AS Lead_OwnerId, Lead.Owner.Name AS Lead_Owner_Name
FROM (SELECT DISTINCT ON (Id) * FROM lead_history WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId')
