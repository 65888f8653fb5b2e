-- Won deals per forecast label at each month end of fiscal year 2026, seeing only forecasts created by then.
WITH won AS (
    SELECT Id, AccountId, CloseDate FROM opportunity
    WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity'
      AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'
),
cutoffs AS (
    SELECT CAST(d AS DATE) AS cutoff FROM generate_series(DATE '2026-02-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)
),
counted AS (
    SELECT c.cutoff, w.Id,
        (SELECT count(*) FROM forecast f WHERE f.Account__c = w.AccountId
            AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP) AND f.CreatedDate < CAST(c.cutoff AS TIMESTAMP)) AS n_att,
        (SELECT count(*) FROM forecast f WHERE f.Account__c = w.AccountId
            AND f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)) AS n_not
    FROM won w JOIN cutoffs c ON w.CloseDate < c.cutoff
)
SELECT CAST(cutoff - INTERVAL 1 DAY AS DATE) AS month_end,
       CASE WHEN n_att = 0 THEN 'No Forecast Created'
            WHEN n_not = 0 THEN 'New Forecast Created After Won Oppo'
            ELSE 'Could be from Recurring Forecast' END AS Forecast_Type,
       count(*) AS n_deals
FROM counted GROUP BY 1, 2
