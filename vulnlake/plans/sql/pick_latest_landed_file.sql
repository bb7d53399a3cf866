SELECT file_name, modified_at FROM feed_documents ORDER BY modified_at DESC, file_name DESC LIMIT 1
