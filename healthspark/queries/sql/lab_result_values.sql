WITH chosen_pages AS {{shared/given_pages}}
SELECT subject_id, path, page_no, line_no, rule, test_name, result_value, result_text, result_flag
FROM {{shared/page_results}}
