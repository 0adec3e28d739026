-- Orders with their normalized currency code and its number of digits.
SELECT *, upper(coalesce(nullif(trim(currency, ' '), ''), 'CNY')) AS code,
       CASE WHEN code IN ('BIF', 'CLP', 'DJF', 'GNF', 'ISK', 'JPY', 'KMF', 'KRW', 'MGA', 'PYG', 'RWF', 'UGX', 'VND', 'VUV',
                          'XAF', 'XOF', 'XPF') THEN 0
            WHEN code IN ('BHD', 'IQD', 'JOD', 'KWD', 'LYD', 'OMR', 'TND') THEN 3 ELSE 2 END AS digits,
       (10 ** digits)::BIGINT AS coins, (10 ** -digits)::DECIMAL(4,3) AS coin
FROM payment_orders
