"""Decontamination, toxicity, chats and page texts."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import made
from pyspark.sql import functions as F
from tidings.llm import chat, contamination, extraction, jobs, toxicity
from tidings.llm.html_blocks import blocks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_contamination_equals_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [(1, made.sentence(rng, 30)), (2, "the magic, answer is 42"), (3, None), (4, " ,"), (None, made.sentence(rng, 14))]
    items += [(10, items[0][1]), (11, "ok")]
    values = made.texts() + [f"x {items[0][1].upper()} y", "The MAGIC answer is 42!", items[4][1], "ok ok", items[0][1][:20]]
    windows = {}
    for name, text in items:
        w = WORD.findall((text or "").lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(name)
    want = []
    for text in values:
        w, hit, names = WORD.findall((text or "").lower()), set(), set()
        for key, owners in windows.items():
            for i in range(len(w) - len(key) + 1):
                if tuple(w[i : i + len(key)]) == key:
                    hit |= set(range(i, i + len(key)))
                    names |= owners
        want.append((len(w), len(hit), sorted(map(str, names - {None}))))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(made.documents(spark, values), table, block_bytes=block_bytes)
    got = found.withColumn("hit", contamination.hit_words()).orderBy("doc_id").collect()
    assert [(r.n_words, r.hit, r["items"]) for r in got] == want
    assert sum(h > 0 for _, h, _ in want) >= 4
    assert contamination.find_passages(made.documents(spark), table.limit(0)).filter("size(spans) > 0").count() == 0


def test_toxicity_chain_on_held_out_documents(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        rude, sloppy = rng.random() < 0.3, rng.random() < 0.4
        text = made.sentence(rng, rng.randint(5, 60)) + " dunce" * rude + " lol" * sloppy
        rows.append((i, text, int(sloppy), int(rude)))
        if i < 600:
            labels.append((i, int(sloppy), int(rude) if i else None))
    docs = spark.createDataFrame([*rows, (9999, None, 0, 0)], "doc_id long, text string, p_rude int, truth int")
    marks = spark.createDataFrame(labels, "doc_id long, sloppy int, rude int")
    chain = toxicity.train(docs, marks, ("sloppy", "rude"), max_rows=500)
    scored = toxicity.score(docs, chain, ("sloppy", "rude")).filter("doc_id >= 600").collect()
    assert len(scored) == 301
    assert np.mean([(r.p_rude > 0.5) == bool(r.truth) for r in scored]) > 0.97
    blank = toxicity.train(docs, marks.limit(0), ("sloppy", "rude"))
    assert toxicity.score(docs, blank, ("sloppy", "rude")).filter("p_rude is not null").count() == 0


def test_only_a_trained_model_rejects_documents(spark, tmp_path):
    rng = random.Random(9)
    docs = spark.createDataFrame(
        [(i, made.sentence(rng, 20) + " dunce" * (i % 4 == 0)) for i in range(200)], "doc_id long, text string"
    )
    rude = [(i, None, int(i % 4 == 0)) for i in range(200)]
    cases = {
        "none": ([], 200),
        "elsewhere": ([(i + 1000, 1, 1) for i in range(50)], 200),
        "no_toxic": ([(i, i % 2, None) for i in range(200)], 200),
        "no_quality": (rude, 150),
    }
    for name, (labels, left) in cases.items():
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        table.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert jobs.without_toxic(spark, docs, f"{tmp_path}/{name}").count() == left, name
        flags = jobs.toxic_documents(spark, f"{tmp_path}/{name}").groupBy("toxic").count().collect()
        assert {r.toxic: r["count"] for r in flags} == ({False: left, True: 200 - left} if left < 200 else {False: 200}), name


# Made-up texts full of template markup.
PIECES = [*"<>[]|/\\sn\n :", "INST]", "<|end|>", "<|turn|>", "</s>", "SYS>"]
MARKUP = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(MARKUP, MARKUP)
def test_any_chat_text_and_role_can_be_read_back(role, text):
    part = {"kind": "text", "text": text}
    formatted, start, end, _, _ = chat.format_turn(role, [part], frozenset([role]))
    assert list(chat.parse(formatted)) == [(role, text)]
    assert chat.unescape(formatted[start:end]) == text
    assert "</s>" not in formatted[start:end] and "[INST]" not in formatted[start:end]


# Made-up turns that try to pass for markup when their parts are put together.
CUTS = st.lists(st.sampled_from(["a", "<", "|", "end", "|>", "\n", "<|turn|>", "assistant", "\\", "</", "s>", "[", "INST]", None]), max_size=12)


@given(CUTS)
def test_markup_cannot_be_put_together_from_parts(pieces):
    parts = [{"kind": "image", "ref": "x", "width": 1, "height": 1} if p is None else {"kind": "text", "text": p} for p in pieces]
    formatted, *_ = chat.format_turn("user", parts, frozenset())
    shown, n = "", 0
    for p in pieces:
        n += p is None
        shown += f"<|image:{n}|>" if p is None else p
    ((role, text),) = chat.parse(formatted)
    assert role == "user" and (n or text == shown)
    assert formatted.count("<|turn|>") == formatted.count("<|end|>") == 1
    assert sum(formatted.count(f"<|image:{i}|>") for i in range(1, n + 1)) == n


def test_parts_become_placeholders_in_order(spark):
    part = "struct(%s as kind, %s as text, %s as ref, %s as width, 28 as height, 1.5D as seconds, 2 as pages)"
    parts = [("'text'", "'see '", "null", 1), ("'image'", "null", "'a.png'", 29), ("'audio'", "null", "'b.wav'", 1)]
    parts += [("'document'", "null", "'c.pdf'", 1), ("'video'", "null", "'d'", 1), ("'text'", "null", "null", 1)]
    turns = spark.sql(f"select 'user' role, array({', '.join(part % p for p in parts)}) parts, 1 formatted")
    row = chat.format_chats(turns).first()
    assert row.formatted == "<|turn|>user\nsee <|image:1|><|audio:2|><|document:3|><|unknown:4|><|end|>\n"
    assert [(a.kind, a.ref, a.n_tokens) for a in row.attachments] == [
        ("image", "a.png", 6), ("audio", "b.wav", 38), ("document", "c.pdf", 512), ("unknown", "d", 1)
    ]
    assert row.attachment_tokens == 557 and row.loss_start == row.loss_end


def test_chat_summaries_with_nulls_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.summarise_chats(turns).collect()}
    assert got == {1: (3, 2), 2: (1, 0)}
    assert chat.summarise_chats(turns.limit(0)).count() == 0


def page(rng, home, *around):
    """A made-up page whose article stands in `home`, and its text."""
    body = [made.sentence(rng, rng.randint(8, 40)) for _ in range(rng.randint(2, 6))]
    article = "".join(f"<p>{b} &amp;\n <b>more</b></p>" for b in body)
    tag = home.split(" ")[0]
    parts = [f"<{a}><p>{made.sentence(rng, rng.randint(2, 12))}</p></{a.split(' ')[0]}>" for a in around]
    cut = len(parts) // 2
    html = f"<html><head><title>t</title></head><body>{''.join(parts[:cut])}<{home}>{article}</{tag}>{''.join(parts[cut:])}"
    return html, "\n\n".join(f"{b} & more" for b in body)


def test_article_text_of_held_out_pages(spark):
    rng = random.Random(2)
    known = [page(rng, "article", "nav", 'div class="ad"', "footer") for _ in range(150)]
    new = [page(rng, "article", "header", "nav", 'div class="cookie-notice"', "form", 'div class="comments"', "aside") for _ in range(40)]
    rows = [(i, h, w) for i, (h, w) in enumerate(known + new)] + [(998, None, ""), (999, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    labeller = extraction.train_labeller(pages.filter("page_id < 150"))
    found = extraction.extract_text(pages.withColumn("want", F.col("text")), labeller).collect()
    assert np.mean([r.text == r.want for r in found if r.page_id < 150]) == 1
    assert np.mean([r.text == r.want for r in found if r.page_id >= 150]) > 0.9
    assert extraction.extract_text(pages.limit(0), extraction.train_labeller(pages.limit(0))).count() == 0


@pytest.mark.parametrize(
    "skipped",
    [
        '<svg class="i"/>',
        "<svg/>",
        '<svg\naria-label="a > b" />',
        "<svg-icon></svg-icon>",
        "<select-box></select-box>",
        '<svg aria-label="/>"><text>drawn</text></svg>',
        "<svg><path d='M0'/><text>drawn</text></svg>",
        "<SCRIPT src='a'>drawn</script>",
        "<select><option>drawn</select>",
    ],
)
def test_only_the_skipped_element_itself_is_left_out(skipped):
    assert [b.text for b in blocks(f"<p>one</p>{skipped}<p>two</p><svg></svg><p>three</p>")] == ["one", "two", "three"]
