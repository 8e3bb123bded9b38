-- The highest threshold that dpd has reached, or 0.
CAST(if(dpd >= 1, least((dpd - 1) // 30, 6) * 30 + 1, 0) AS INTEGER)
