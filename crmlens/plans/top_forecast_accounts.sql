-- The ten accounts with the largest forecast totals per currency.
SELECT CurrencyIsoCode, CAST(rnk AS INTEGER) AS rank, Account__c, total FROM (
    SELECT *, row_number() OVER (PARTITION BY CurrencyIsoCode ORDER BY total DESC, Account__c) AS rnk FROM (
        SELECT CurrencyIsoCode, Account__c, CAST(sum(Amount__c) AS DECIMAL(28, 2)) AS total FROM forecast
        WHERE Account__c IS NOT NULL AND CurrencyIsoCode IS NOT NULL AND Amount__c IS NOT NULL GROUP BY 1, 2
    )
) WHERE rnk <= 10
