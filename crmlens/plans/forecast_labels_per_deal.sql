-- Per won deal: forecast rows before and at-or-after its close midnight, and the label.
WITH won AS (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'),
counted AS (
    SELECT w.Id, w.AccountId, w.CloseDate,
        (SELECT count(*) FROM forecast f WHERE f.Account__c = w.AccountId
            AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)) AS n_attributable,
        (SELECT count(*) FROM forecast f WHERE f.Account__c = w.AccountId
            AND f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)) AS n_not_attributable
    FROM won w
)
SELECT *, CASE WHEN n_attributable = 0 THEN 'No Forecast Created'
               WHEN n_not_attributable = 0 THEN 'New Forecast Created After Won Oppo'
               ELSE 'Could be from Recurring Forecast' END AS Forecast_Type
FROM counted
