-- Won main deals of fiscal year 2026 in the report's 14 columns.
SELECT Id, AccountId, Account.Name AS Account_Name, Name, StageName, CreatedDate, CloseDate, Amount, OwnerId,
       Owner.Name AS Owner_Name, Owner.UserRegion__c AS Owner_UserRegion__c, CurrencyIsoCode, Type, Ramp_up_time_years__c
FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'
