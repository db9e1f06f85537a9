-- The timeline rows inside each request's window.
SELECT w.request_id, t.*, t.weight_lb * (t.body_fat_pct / 100) AS fat_mass_lb
FROM {{request_windows}} w
JOIN {{daily_timeline}} t
    ON t.subject_id = w.subject_id AND t.date BETWEEN w.window_start AND w.window_end
