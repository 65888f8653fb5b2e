-- Won deals and revenue by owner region, forecast label and deal currency.
WITH won AS (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'),
l AS (
    SELECT w.*,
        CASE WHEN NOT EXISTS (SELECT 1 FROM forecast f WHERE f.Account__c = w.AccountId
                              AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)) THEN 'No Forecast Created'
             WHEN NOT EXISTS (SELECT 1 FROM forecast f WHERE f.Account__c = w.AccountId
                              AND f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)) THEN 'New Forecast Created After Won Oppo'
             ELSE 'Could be from Recurring Forecast' END AS Forecast_Type
    FROM won w
)
SELECT Owner.UserRegion__c AS UserRegion__c, Forecast_Type, CurrencyIsoCode, count(*) AS n_deals,
       CAST(sum(Amount) AS DECIMAL(28, 2)) AS revenue
FROM l GROUP BY 1, 2, 3
