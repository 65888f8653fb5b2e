-- Won main revenue of fiscal year 2026 per owner and currency.
SELECT OwnerId, CurrencyIsoCode, max(Owner.Name) AS owner_name, count(*) AS n_deals,
       CAST(sum(Amount) AS DECIMAL(28, 2)) AS revenue
FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01' GROUP BY 1, 2
