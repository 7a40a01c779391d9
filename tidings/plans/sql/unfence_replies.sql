WITH {keyword_replies}
SELECT reply_id, request_id, cleaned FROM kr_clean
