-- The text in cell as a finite double, or null.
CASE
    WHEN regexp_full_match(replace(cell, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(replace(cell, ',', '') AS DOUBLE))
        THEN try_cast(replace(cell, ',', '') AS DOUBLE)
END
