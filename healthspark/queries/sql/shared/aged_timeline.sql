-- The timeline with each row's distance in days from the subject's newest date.
SELECT *, max(date) OVER (PARTITION BY subject_id) - date AS age FROM {{daily_timeline}}
