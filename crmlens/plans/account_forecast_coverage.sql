-- Accounts with won deals: forecasts, and those created after the earliest won close.
WITH a AS (
    SELECT AccountId, count(*) AS n_won_deals, min(CloseDate) AS first_close
    FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01' AND AccountId IS NOT NULL GROUP BY 1
)
SELECT a.AccountId, a.n_won_deals,
       (SELECT count(*) FROM forecast f WHERE f.Account__c = a.AccountId) AS n_forecasts,
       (SELECT count(*) FROM forecast f WHERE f.Account__c = a.AccountId
            AND f.CreatedDate >= CAST(a.first_close AS TIMESTAMP)) AS n_after_close
FROM a
