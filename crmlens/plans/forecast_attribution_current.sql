-- Forecast attribution for fiscal year 2026 over the deal table brought up to date with the change feed.
WITH v AS (
    SELECT * EXCLUDE (ReplayId, IsDeleted, ChangeType), ReplayId, COALESCE(IsDeleted, false) AS IsDeleted, 1 AS src
    FROM opportunity_change
    UNION ALL BY NAME
    SELECT *, CAST(NULL AS BIGINT) AS ReplayId, false AS IsDeleted, 0 AS src FROM opportunity
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC, src DESC, COALESCE(ReplayId, -1) DESC) AS rn
    FROM v
),
merged AS (
    SELECT * EXCLUDE (ReplayId, IsDeleted, src, rn) FROM ranked WHERE rn = 1 AND NOT IsDeleted
),
won AS (
    SELECT * FROM merged
    WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity'
      AND CloseDate >= DATE '2026-01-01' AND CloseDate < DATE '2027-01-01'
),
fc AS (SELECT * FROM forecast WHERE Account__c IS NOT NULL),
att AS (
    SELECT w.Id AS OpportunityId, f.CurrencyIsoCode, COALESCE(SUM(f.Amount__c), 0) AS total
    FROM won w JOIN fc f ON f.Account__c = w.AccountId AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)
    WHERE f.CurrencyIsoCode IS NOT NULL
    GROUP BY 1, 2
),
notatt AS (
    SELECT w.Id AS OpportunityId, f.CurrencyIsoCode, COALESCE(SUM(f.Amount__c), 0) AS total
    FROM won w JOIN fc f ON f.Account__c = w.AccountId AND f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)
    WHERE f.CurrencyIsoCode IS NOT NULL
    GROUP BY 1, 2
),
labelled AS (
    SELECT w.*,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM fc f WHERE f.Account__c = w.AccountId
                             AND f.CreatedDate >= CAST(w.CloseDate AS TIMESTAMP)) THEN 'No Forecast Created'
            WHEN NOT EXISTS (SELECT 1 FROM fc f WHERE f.Account__c = w.AccountId
                             AND f.CreatedDate < CAST(w.CloseDate AS TIMESTAMP)) THEN 'New Forecast Created After Won Oppo'
            ELSE 'Could be from Recurring Forecast'
        END AS Forecast_Type
    FROM won w
)
SELECT l.Id AS Oppo_Id, l.AccountId, l.Account.Name AS Account_Name, l.Name AS Oppo_Name, l.StageName,
       l.CreatedDate AS Oppo_Created_Date, l.CloseDate AS Oppo_Close_Date, l.Amount AS Oppo_Revenue,
       l.OwnerId AS Oppo_Owner_Id, l.Owner.Name AS Oppo_Owner, l.CurrencyIsoCode, l.Type AS Oppo_Type,
       l.Ramp_up_time_years__c, l.Forecast_Type,
       CAST(a.total AS DECIMAL(28, 2)) AS Attributable_Forecasts,
       CAST(n.total AS DECIMAL(28, 2)) AS Not_Attributable_Forecasts
FROM labelled l
LEFT JOIN att a ON a.OpportunityId = l.Id
LEFT JOIN notatt n ON n.OpportunityId = l.Id
