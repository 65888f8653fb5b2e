-- Deals of 2026 that aren't won, and forecasts for 2026, per account, business line and currency.
WITH both_sides AS (
    SELECT AccountId, BusinessLine__c, CurrencyIsoCode, coalesce(StageName = 'Closed Lost', false) AS lost, Amount AS deal, NULL AS planned, 1 AS is_deal
    FROM opportunity
    WHERE StageName IS DISTINCT FROM 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND year(CloseDate) = 2026
    UNION ALL
    SELECT Account__c, Business_line__c, CurrencyIsoCode, false, NULL, Amount__c, 0 FROM forecast
    WHERE year(Date__c) = 2026 AND Account__c <> '001Hv0000000000AAA'
)
SELECT AccountId, BusinessLine__c, CurrencyIsoCode,
       count(*) FILTER (is_deal = 1 AND NOT lost) AS n_open, coalesce(sum(deal) FILTER (NOT lost), 0)::DECIMAL(28, 2) AS open_amount,
       count(*) FILTER (lost) AS n_lost, coalesce(sum(deal) FILTER (lost), 0)::DECIMAL(28, 2) AS lost_amount,
       count(*) FILTER (is_deal = 0) AS n_forecasts, coalesce(sum(planned), 0)::DECIMAL(28, 2) AS forecast_amount
FROM both_sides WHERE AccountId IS NOT NULL
GROUP BY ALL
