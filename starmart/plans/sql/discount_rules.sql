-- The staged discount rules in their real types. Only a null end is open.
SELECT discount_id,
       TRY_CAST(regexp_extract(valid_from, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP) AS opens,
       if(
           valid_until IS NULL,
           TIMESTAMP 'infinity',
           TRY_CAST(regexp_extract(valid_until, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1) AS TIMESTAMP)
       ) AS closes,
       TRY_CAST(regexp_extract(min_total, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS threshold,
       TRY_CAST(regexp_extract(percentage, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(5, 2)) AS percentage
FROM discounts
