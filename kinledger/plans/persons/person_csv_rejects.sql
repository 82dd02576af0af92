-- uses: delivered_lines
SELECT file_name, line_no, reason, line_text
FROM delivered_lines
WHERE reason IS NOT NULL
