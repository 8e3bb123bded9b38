-- numerator over denominator in percent, in whole-number arithmetic: cut after three decimal
-- places, then rounded to two.
CAST(round(
    CAST(CAST(numerator * 1000000 AS HUGEINT) * 100000
         // CAST(nullif(denominator, 0) * 1000000 AS HUGEINT) AS DECIMAL(28, 0)) * 0.001,
    2) AS DECIMAL(26, 2))
