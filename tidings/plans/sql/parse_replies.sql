WITH {keyword_replies}
SELECT reply_id, request_id, keyword, category, parse_error FROM kr_parsed
