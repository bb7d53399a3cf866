SELECT * EXCLUDE (score_file, score_position) FROM summary
