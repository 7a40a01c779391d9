WITH {questions}
SELECT request_id, keyword FROM valid
