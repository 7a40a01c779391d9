"""Passage, line and document copies against brute force."""

import random
import re
from collections import Counter
from math import comb

import made
from tidings.llm import jobs, line_copies, near_duplicates, passages
from tidings.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def passages_left(values, window):
    words = [WORD.findall(t or "") for t in values]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {
            j
            for i in range(len(w) - window + 1)
            if seen[tuple(w[i : i + window])] > 1
            for j in range(i, i + window)
        }
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def test_passages_equal_brute_force_for_rare_and_frequent_prefixes(spark):
    values = made.texts()
    want = list(passages_left(values, 35))
    assert sum(n for _, n, _ in want) > 500
    for group_rows in (50_000, 2):
        rows = passages.drop_repeated_passages(made.documents(spark, values), group_rows=group_rows)
        got = [(r.n_words, r.n_removed, r.kept) for r in rows.orderBy("doc_id").collect()]
        assert got == want


def test_passages_of_empty_tables_and_repeated_rows(spark):
    assert passages.drop_repeated_passages(made.empty(spark)).count() == 0
    row = (None, " ".join(map(str, range(40))))
    docs = spark.createDataFrame([row, row, (1, "a b")], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept) for r in passages.drop_repeated_passages(docs).collect())
    assert got == [(2, 0, "a b"), (40, 40, ""), (40, 40, "")]


def lines_left(values):
    first, before, out = {}, [], []
    for d, text in enumerate(values):
        for i, line in enumerate((text or "").split("\n")):
            if re.search(r"\S", line, re.A) and line not in first:
                first[line] = (d, i)
                before.append(line)
    late = {b for j, b in enumerate(before) if len(b) >= 20 and any(edit(a, b) for a in before[:j])}
    for d, text in enumerate(values):
        lines = (text or "").split("\n")
        keep = [x for i, x in enumerate(lines) if x not in first or (first[x] == (d, i) and x not in late)]
        out.append(None if text is None else "\n".join(keep))
    return out, late


def edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_lines_equal_brute_force(spark):
    line = "Read our terms and conditions."
    edits = [line, line[1:], line[:-1], "X" + line, line.replace("o", "ö", 1), line + "é", line[:9] + line[10:]]
    values = [f"{a}\n\nown line {i}\n{line}" for i, a in enumerate(edits)]
    values += [None, "", "\n\n", "short", "shart", "y" * 19, "y" * 20, "z" * 20, "z" * 19, line[2:], "a\n\na", *made.texts()]
    want, late = lines_left(values)
    assert len(late) >= 6
    rows = line_copies.drop_repeated_lines(made.documents(spark, values)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == want
    lost = [0 if t is None else t.count("\n") - (w.count("\n") if w or "\n" not in t else -1) for t, w in zip(values, want, strict=True)]
    assert sum(r.n_removed for r in rows) >= sum(lost) - len(values)
    assert line_copies.drop_repeated_lines(made.empty(spark)).count() == 0


def groups(values, percent=85):
    """Shingle counts and smallest linked index by comparing every pair."""
    sets = []
    for t in values:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    group, before = list(range(len(sets))), None
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return [len(s) for s in sets], group


def test_near_duplicates_equal_brute_force(spark):
    values = made.texts()
    # A family whose members differ from each other more than from the first one.
    base = [f"w{i}" for i in range(200)]
    for i in range(40):
        values.append(" ".join("new" if j in (5 * i, (7 * i + 3) % 200) else w for j, w in enumerate(base)))
    sizes, group = groups(values)
    rows = near_duplicates.near_duplicates(made.documents(spark, values)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (n, 3 * g + 1, g == i) for i, (n, g) in enumerate(zip(sizes, group, strict=True))
    ]
    assert len(set(group)) < len(values) - 20
    assert near_duplicates.near_duplicates(made.empty(spark)).count() == 0


def test_a_large_family_gives_fewer_links_than_members(spark, monkeypatch):
    """Many members lie just below the threshold of the hub and of most others."""
    rng = random.Random(12)
    base = [f"w{i}" for i in range(300)]
    values = []
    for i in range(260):
        changed = set(rng.sample(range(300), rng.randint(2, 6)))
        values.append(" ".join(f"x{i}" if j in changed else w for j, w in enumerate(base)))
    emitted, apart = [], near_duplicates._apart

    def counting(*args):
        links = apart(*args).cache()
        emitted.append(links.count())
        return links

    monkeypatch.setattr(near_duplicates, "_apart", counting)
    rows = near_duplicates.near_duplicates(made.documents(spark, values)).orderBy("doc_id").collect()
    group = groups(values)[1]
    assert [r.component_id for r in rows] == [3 * g + 1 for g in group]
    assert 0 < emitted[0] < 2 * len(values) and 3 < len(set(group)) < 200


def test_bands_bring_pairs_at_any_threshold_together():
    for percent in range(10, 100):
        bands, size = near_duplicates._layout(percent)
        assert bands * size <= 2 * near_duplicates.PERMUTATIONS
        assert (1 - (percent / 100) ** size) ** bands <= near_duplicates.MISSED


def test_signatures_rule_out_few_pairs_at_the_threshold():
    n = 2 * near_duplicates.PERMUTATIONS
    for percent in (70, 80, 85, 90):
        equal, least = percent / 100, near_duplicates._least(percent)
        below = (comb(n, k) * equal**k * (1 - equal) ** (n - k) for k in range(n + 1) if k / n < least)
        assert sum(below) < 3e-6


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    # Made-up texts: 13 changed last words leave 83 percent of the shingles in common, 20 leave 75.
    base = [f"w{i}" for i in range(144)]
    values = [" ".join([*base[: 144 - n], *(f"{n}x{i}" for i in range(n))]) for n in (0, 13, 20)]
    assert groups(values)[1] == [0, 1, 2] and groups(values, 80)[1] == [0, 0, 2]
    left = jobs.without_near_copies(spark, made.documents(spark, values), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 7]


def test_blocks_of_a_large_bucket_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    test_near_duplicates_equal_brute_force(spark)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 20)] + [(3, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 20)}}
