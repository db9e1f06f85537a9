-- The page table, read by the default rules. The next pieces read pages from chosen_pages.
SELECT *, false AS is_strict FROM report_pages
