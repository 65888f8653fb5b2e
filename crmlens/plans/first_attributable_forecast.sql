-- Per won deal with an attributable forecast: the first one's time, days after close, ties at it.
WITH won AS (SELECT * FROM opportunity WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'),
p AS (
    SELECT w.Id, w.CloseDate, f.CreatedDate FROM won w
    JOIN forecast f ON f.Account__c = w.AccountId AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)
),
firsts AS (SELECT Id, CloseDate, min(CreatedDate) AS first_forecast_at FROM p GROUP BY 1, 2)
SELECT x.Id, x.CloseDate, x.first_forecast_at,
       CAST(floor(epoch(x.first_forecast_at - CAST(x.CloseDate AS TIMESTAMP)) / 86400) AS INTEGER) AS days_after_close,
       (SELECT count(*) FROM p WHERE p.Id = x.Id AND p.CreatedDate = x.first_forecast_at) AS n_same_time
FROM firsts x
