-- References from deals and forecasts to parents that do not exist.
SELECT 'opportunity' AS source, Id AS record_id, 'AccountId' AS column_name, AccountId AS value FROM opportunity
WHERE AccountId IS NOT NULL AND AccountId NOT IN (SELECT Id FROM account)
UNION ALL
SELECT 'opportunity', Id, 'OwnerId', OwnerId FROM opportunity
WHERE OwnerId IS NOT NULL AND OwnerId NOT IN (SELECT Id FROM crm_user)
UNION ALL
SELECT 'opportunity', Id, 'RecordTypeId', RecordTypeId FROM opportunity
WHERE RecordTypeId IS NOT NULL AND RecordTypeId NOT IN (SELECT Id FROM record_type)
UNION ALL
SELECT 'forecast', Id, 'Account__c', Account__c FROM forecast
WHERE Account__c IS NOT NULL AND Account__c NOT IN (SELECT Id FROM account)
UNION ALL
SELECT 'forecast', Id, 'CreatedById', CreatedById FROM forecast
WHERE CreatedById IS NOT NULL AND CreatedById NOT IN (SELECT Id FROM crm_user)
