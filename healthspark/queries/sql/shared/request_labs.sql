-- The lab results inside each request's window, and whether its panel choice keeps them.
SELECT r.request_id, r.tests, l.*,
    coalesce(len(r.panels), 0) = 0
        OR coalesce(list_contains(r.panels, l.panel_name), false) AS is_chosen
FROM view_requests r
JOIN {{request_windows}} w USING (request_id)
JOIN lab_results l
    ON l.subject_id = r.subject_id AND l.test_date BETWEEN w.window_start AND w.window_end
