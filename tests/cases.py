"""Small hand-made tables with edge cases. All texts are made up for the tests."""

ARTICLES = [
    [1, "tech", "Apple unveils a phone. Shares rise.", "Apple unveils a phone"],
    [2, "business", "Pineapple exports hit 1.5bn. Growers cheer.", "Pineapple exports hit 1"],
    [3, "sport", "FOOTBALL final tonight", "FOOTBALL final tonight"],
    [4, "politics", "U.S. election nears.", "U"],
    [5, "entertainment", 'They said "cut", then left.\nThe movie ended.', 'They said "cut", then left'],
    [6, "tech", ".com firms renew mobile phone deals.", ""],
    [7, "business", "\t CAFÉ food prices up 100%\u00a0. More soon.", "CAFÉ food prices up 100%"],
    [8, None, "The café stays open 100 days.", "The café stays open 100 days"],
    [9, "sport", None, None],
    [10, "tech", "Logs sit in c:\\logs\\app_1", "Logs sit in c:\\logs\\app_1"],
    [11, "tech", "Apple unveils a phone. Shares rise.", "Apple unveils a phone"],
    [12, "sport", "Football boss resigns.", "Football boss resigns"],
]

# keyword, limit, offset, expected row ids newest first
SEARCHES = [
    ["apple", 10, 0, [11, 2, 1]],
    ["apple", 2, 2, [1]],
    ["FootBall", 10, 0, [12, 3]],
    ["mobile phone", 10, 0, [6]],
    ["new", 10, 0, [6]],
    ["café", 10, 0, [8]],
    ["CAFÉ", 10, 0, [7]],
    ["100%", 10, 0, [8, 7]],
    ["c_t", 10, 0, [5]],
    ["left%movie", 10, 0, [5]],
    ["c.t", 10, 0, []],
    ["c:\\logs", 10, 0, [10]],
    ["' OR 1=1 --", 10, 0, []],
    ["%", 10, 0, [12, 11, 10, 8, 7, 6, 5, 4, 3, 2]],
    ["", 10, 0, [12, 11, 10, 9, 8, 7, 6, 5, 4, 3]],
    [None, 10, 0, [12, 11, 10, 9, 8, 7, 6, 5, 4, 3]],
    [None, 10, 10, [2, 1]],
]

# category, keyword, page, limit, total, total_pages, row ids
PAGES = [
    ["tech", None, 1, 3, 4, 2, [11, 10, 6]],
    ["tech", None, 2, 3, 4, 2, [1]],
    ["tech", None, 3, 3, 4, 2, []],
    ["tech", "apple", 1, 20, 2, 1, [11, 1]],
    [None, "phone", 1, 20, 3, 1, [11, 6, 1]],
    [None, "zzzz", 1, 20, 0, 0, []],
]

# question, rule keyword
RULE_KEYWORDS = [
    ["anything new on the harbour strike", "strike"],
    ["Who won both cup finals", "final"],
    ["recipes with local foods", "food"],
    ["weather news", "new"],
    ["Is that bridge open yet?", "open"],
    ["WHY ARE TRAINS LATE", "late"],
    ["rent prices since 2019", "since"],
    ["Which parties lost seats", "seat"],
    ["two wooden thbles", "thble"],
    ["business", "busine"],
    ["boss", "bo"],
    ["ssss", ""],
    ["UK tax", None],
    ["covid19 snake_case", None],
    ["best cafés", "best"],
    ["good résumé thaté", "good"],
    ["world's e-mail", "mail"],
    ["area²", None],
    ["最新新聞", None],
]

# keyword reply for the question 'recipes with local foods', final keyword, parse error
KEYWORD_REPLIES = [
    ['{"keyword": "Apple"}', "Apple", False],
    ['```json\n{"keyword": "mobile phones"}\n```', "mobile phones", False],
    ['  ```\n{"keyword": "oil"}\n```\n', "oil", False],
    ['{"keyword": "Apple", "category": "tech"}', "Apple", False],
    ['{"keyword": 2021}', "2021", False],
    ['{"keyword": null}', "food", False],
    ['{"keyword": ""}', "food", False],
    ["{}", "food", False],
    ['```JSON\n{"keyword": "oil"}\n```', "food", True],
    ['```json {"keyword": "oil"}```', "food", True],
    ["{'keyword': 'oil'}", "food", True],
    ['[{"keyword": "oil"}]', "food", True],
    ["null", "food", True],
    ["", "food", True],
]

STRUCTURED_REPLIES = [
    ['{"keyword": "chocolate", "min_score": 5, "max_score": 5}', ["chocolate", 5, 5, None, None, None]],
    ['{"product": "P1", "user": "U7", "sentiment": "negative"}', [None, None, None, "P1", "U7", "negative"]],
    ['{"min_score": 9}', [None, 9, None, None, None, None]],
    ['{"min_score": "4", "keyword": 3}', [None, None, None, None, None, None]],
]

# request body, trimmed question or None when rejected
BODIES = [
    ['{"query": "  latest news\\n"}', "latest news"],
    ['{"query": " \\t "}', None],
    ['{"query": null}', None],
    ["{}", None],
    ['{"query": "\u3000tech\u00a0"}', "tech"],
    ['{"query": 2021}', "2021"],
    ['{"query": "x"} trailing', None],
    ['{"query": "truncated', None],
    ['[{"query": "x"}]', None],
    [None, None],
]

# micro-batch, seconds, fresh (one keyword)
REPEATS = [[0, 0, True], [0, 10, False], [0, 29, False], [1, 30, True], [1, 59, False], [2, 60, True], [2, 100, True]]
