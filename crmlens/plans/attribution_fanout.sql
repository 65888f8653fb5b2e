-- Per won deal: distinct named currencies on each side and the report rows they make.
WITH won AS (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'),
c AS (
    SELECT w.Id,
        count(DISTINCT f.CurrencyIsoCode) FILTER (WHERE f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)) AS a,
        count(DISTINCT f.CurrencyIsoCode) FILTER (WHERE f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)) AS b
    FROM won w LEFT JOIN forecast f ON f.Account__c = w.AccountId GROUP BY w.Id
)
SELECT Id, a AS attributable_currencies, b AS not_attributable_currencies,
       greatest(a, 1) * greatest(b, 1) AS report_rows FROM c
