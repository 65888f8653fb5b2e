-- Not-won main deals of fiscal year 2026 by stage as written and currency.
SELECT StageName, CurrencyIsoCode, count(*) AS n_deals, CAST(sum(Amount) AS DECIMAL(28, 2)) AS amount
FROM opportunity WHERE RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01' AND StageName IS DISTINCT FROM 'Closed Won' GROUP BY 1, 2
