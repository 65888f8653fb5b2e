-- Attributable forecasts whose currency differs from the won deal's, per deal and currency.
SELECT w.Id, w.CurrencyIsoCode AS deal_currency, f.CurrencyIsoCode AS forecast_currency, count(*) AS n_forecasts,
       CAST(COALESCE(sum(f.Amount__c), 0) AS DECIMAL(28, 2)) AS amount
FROM (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01') w
JOIN forecast f ON f.Account__c = w.AccountId AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)
WHERE w.CurrencyIsoCode IS NOT NULL AND f.CurrencyIsoCode IS NOT NULL AND w.CurrencyIsoCode <> f.CurrencyIsoCode
GROUP BY 1, 2, 3
