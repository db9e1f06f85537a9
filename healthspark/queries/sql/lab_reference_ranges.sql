WITH chosen_pages AS {{shared/given_pages}}
SELECT subject_id, path, page_no, line_no,
    reference_range_text, reference_range_low, reference_range_high, result_unit
FROM {{shared/page_results}}
