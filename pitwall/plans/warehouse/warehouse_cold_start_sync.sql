SELECT * FROM ${stored_rows} WHERE session_key = (SELECT session_key FROM ${current_session} WHERE is_current)
