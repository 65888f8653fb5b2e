-- Every (won deal, forecast) pair with the forecast created at or after the close midnight.
SELECT w.Id AS OpportunityId, f.Id, f.Account__c, f.CreatedDate, f.Date__c, f.Amount__c, f.CurrencyIsoCode, f.CreatedById
FROM (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01') w
JOIN forecast f ON f.Account__c = w.AccountId AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)
