-- Fields in which a linked entry and result differ.
-- uses: linked_entries clean_results
SELECT DISTINCT * FROM (
    SELECT entry_row_no, result_row_no, unnest(['finish_position', 'grid', 'laps']) AS field_name,
           unnest([finish_position_x, grid_x, laps_x]) AS event_value,
           unnest([finish_position, grid_y, laps_y]) AS result_value
    FROM linked_entries JOIN clean_results ON row_no = result_row_no
)
WHERE event_value != result_value
