SELECT source_file, batch_date, window_start, window_end, CAST(landings AS BIGINT) AS landings FROM file_windows
