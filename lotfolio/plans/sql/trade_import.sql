-- uses: white_space
WITH stripped AS (
    SELECT DISTINCT import_id, account_id, asset, lower(trim(side, characters)) AS side,
           trim(trade_time, characters) AS moment,
           [trim(number, characters) FOR number IN [quantity, unit_price, fee]] AS numbers
    FROM trade_imports, white_space
),
typed AS (
    SELECT import_id, account_id, if(side IN ('buy', 'sell'), side, NULL) AS side, asset,
           if(regexp_full_match(moment, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND moment >= '0001',
              try_cast(moment AS TIMESTAMP), NULL) AS trade_ts,
           [if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               try_cast(number AS DECIMAL(18, 6)), NULL) FOR number IN numbers] AS amounts
    FROM stripped
)
SELECT * EXCLUDE (amounts), amounts[1] AS quantity, amounts[2] AS unit_price, coalesce(amounts[3], 0) AS fee,
       coalesce(account_id IS NOT NULL AND side IS NOT NULL AND amounts[1] > 0
                AND trim(asset, (SELECT characters FROM white_space)) <> '', false) AS accepted
FROM typed
