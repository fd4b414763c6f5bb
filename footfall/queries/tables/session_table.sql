SELECT * FROM session_rows
