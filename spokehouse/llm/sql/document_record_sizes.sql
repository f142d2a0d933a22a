SELECT doc_id, ifnull(strlen(text), 0) + 16 AS size FROM documents
