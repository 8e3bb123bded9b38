-- nominal_minor at rate per base units, in whole-number arithmetic: cut after seven decimal
-- places, then rounded to six.
CAST(round(
    CAST(nominal_minor * CAST(CAST(rate AS DECIMAL(30, 6)) * 10000000 AS HUGEINT)
         // (CAST(nullif(base, 0) AS HUGEINT) * 100) AS DECIMAL(28, 0)) * 0.0000001,
    6) AS DECIMAL(26, 6))
