SELECT file_id, line_no, file_name, line, reason FROM uploaded_lines WHERE reason IS NOT NULL
