-- Forecast rows and amounts per account, forecast month and currency.
SELECT Account__c, CAST(date_trunc('month', Date__c) AS DATE) AS month, CurrencyIsoCode, count(*) AS n_forecasts,
       CAST(sum(Amount__c) AS DECIMAL(28, 2)) AS amount
FROM forecast WHERE Account__c IS NOT NULL GROUP BY 1, 2, 3
