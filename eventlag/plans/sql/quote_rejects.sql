-- Invalid quotes with the first rule they fail.
SELECT quote_id, symbol, close,
       CASE WHEN symbol IS NULL OR trim(symbol) = '' THEN 'missing_symbol' ELSE 'bad_close' END AS reason
FROM quotes
WHERE symbol IS NULL OR trim(symbol) = '' OR close IS NULL
   OR NOT regexp_full_match(trim(close), '[+-]?[0-9]+(\.[0-9]+)?')
