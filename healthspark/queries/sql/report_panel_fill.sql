WITH chosen_pages AS {{shared/given_pages}}
SELECT subject_id, path, page_no, line_no, panel_name, header_page_no, header_line_no
FROM {{shared/page_results}}
