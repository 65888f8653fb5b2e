-- Every lead history row with nested leaves as columns and no metadata.
SELECT Id, LeadId, Field, OldValue, NewValue, DataType, CreatedById, CreatedDate,
       Lead.SDROwner__c AS Lead_SDROwner__c, Lead.SalesOwner__c AS Lead_SalesOwner__c,
       Lead.OwnerId AS Lead_OwnerId, Lead.Owner.Name AS Lead_Owner_Name
FROM lead_history
