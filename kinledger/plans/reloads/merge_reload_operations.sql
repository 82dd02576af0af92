-- uses: reload_spans
SELECT * EXCLUDE (start_pos, end_pos) FROM reload_spans
