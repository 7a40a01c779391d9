WITH {questions}
SELECT request_id, question, error FROM q_all
