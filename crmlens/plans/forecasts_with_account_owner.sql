-- Forecasts with an account, their account's name and region and the account owner's name and region.
SELECT f.Id, f.Account__c, f.CreatedDate, f.Amount__c, f.CurrencyIsoCode,
       a.Name AS Account_Name, a.Region__c AS Account_Region__c, a.OwnerId AS Account_OwnerId,
       u.Name AS Account_Owner_Name, u.UserRegion__c AS Account_Owner_UserRegion__c
FROM forecast f
LEFT JOIN account a ON a.Id = f.Account__c
LEFT JOIN crm_user u ON u.Id = a.OwnerId
WHERE f.Account__c IS NOT NULL
