WITH {questions}
SELECT request_id, tokens FROM valid
