-- Forecasts with an account in 12 columns.
SELECT Id, Account__c, Account__r.Name AS Account__r_Name, CreatedDate, Date__c, Amount__c, CreatedById,
       CreatedBy.Name AS CreatedBy_Name, Account__r.Region__c AS Account__r_Region__c, CurrencyIsoCode,
       Business_line__c, Product_Family__c
FROM forecast WHERE Account__c IS NOT NULL
