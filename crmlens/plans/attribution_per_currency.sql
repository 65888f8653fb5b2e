-- Per won deal and forecast currency met on either side: label and both totals.
WITH won AS (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'),
pairs AS (
    SELECT w.Id, f.CurrencyIsoCode, f.Amount__c, f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP) AS after_close
    FROM won w JOIN forecast f ON f.Account__c = w.AccountId AND f.CreatedDate IS NOT NULL
),
labels AS (
    SELECT w.Id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.Id = w.Id AND p.after_close) THEN 'No Forecast Created'
             WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.Id = w.Id AND NOT p.after_close)
                 THEN 'New Forecast Created After Won Oppo'
             ELSE 'Could be from Recurring Forecast' END AS Forecast_Type
    FROM won w
),
per_currency AS (
    SELECT Id, CurrencyIsoCode AS Forecast_Currency,
        CASE WHEN count(*) FILTER (WHERE after_close) > 0
             THEN COALESCE(sum(Amount__c) FILTER (WHERE after_close), 0) END AS att,
        CASE WHEN count(*) FILTER (WHERE NOT after_close) > 0
             THEN COALESCE(sum(Amount__c) FILTER (WHERE NOT after_close), 0) END AS notatt
    FROM pairs WHERE CurrencyIsoCode IS NOT NULL GROUP BY 1, 2
)
SELECT l.Id AS Oppo_Id, c.Forecast_Currency, l.Forecast_Type,
       CAST(c.att AS DECIMAL(28, 2)) AS Attributable_Forecasts, CAST(c.notatt AS DECIMAL(28, 2)) AS Not_Attributable_Forecasts
FROM labels l LEFT JOIN per_currency c ON c.Id = l.Id
