-- The column time_text as a timestamp, or null.
CASE
    WHEN regexp_matches(time_text, '0000') THEN NULL
    WHEN regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d *')
        THEN try_strptime(trim(time_text, ' '), '%Y-%m-%d')
    WHEN regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d[ Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
        THEN try_strptime(replace(upper(trim(time_text, ' ')), 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(time_text, ' *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim(time_text, ' '), '%m/%d/%Y')
    WHEN regexp_full_match(time_text, ' *[A-Za-z]+ \d\d?, \d{4} \d\d?:[0-5]\d:[0-5]\d [AaPp][Mm] *')
        THEN try_strptime(upper(trim(time_text, ' ')), '%B %d, %Y %I:%M:%S %p')
END
