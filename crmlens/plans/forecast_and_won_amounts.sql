-- Forecast and won amounts per account, month and currency of 2026.
WITH won AS (
    SELECT AccountId, date_trunc('month', CloseDate)::DATE AS month, CurrencyIsoCode, sum(Amount) AS won
    FROM opportunity
    WHERE StageName = 'Closed Won' AND RecordType.Name = 'Main Opportunity' AND year(CloseDate) = 2026
      AND AccountId IS NOT NULL AND CurrencyIsoCode IS NOT NULL
    GROUP BY ALL
),
planned AS (
    SELECT Account__c AS AccountId, date_trunc('month', Date__c)::DATE AS month, CurrencyIsoCode, sum(Amount__c) AS planned
    FROM forecast
    WHERE year(Date__c) = 2026 AND Account__c IS NOT NULL AND CurrencyIsoCode IS NOT NULL
    GROUP BY ALL
)
SELECT AccountId, month, CurrencyIsoCode, coalesce(planned, 0)::DECIMAL(28, 2) AS forecast_amount,
       coalesce(won, 0)::DECIMAL(28, 2) AS won_revenue, (coalesce(won, 0) - coalesce(planned, 0))::DECIMAL(28, 2) AS difference
FROM won FULL JOIN planned USING (AccountId, month, CurrencyIsoCode)
