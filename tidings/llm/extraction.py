"""The main text of web pages, found by a recurrent block labeller.

The labeller is trained when the job starts, on a sample of the pages themselves: those that mark
their article show what articles look like, also for pages that don't. Pages are then labelled
where they lie, each as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.block_labeller import Labeller, lessons
from tidings.llm.html_blocks import blocks

#: A made-up page to learn from when the sample marks no article at all.
EXAMPLE = (
    "<html><head><title>Some news</title></head><body><nav><ul><li><a>home</a></li><li><a>news</a></li></ul></nav>"
    "<article><h1>Some news</h1><p>Something happened today, as people on the spot say.</p>"
    "<p>More will be known once the day is over and everyone is back.</p></article>"
    "<footer>all rights reserved</footer></body></html>"
)


def train_labeller(pages: DataFrame, max_pages: int = 250, page_id: str = "page_id", html: str = "html") -> Labeller:
    """Trains on at most `max_pages` pages, chosen by the hash of their id."""
    # The ids are chosen first, so that no task sends more than its share of the sample's pages.
    ids = pages.select(page_id).dropna().distinct().orderBy(F.xxhash64(page_id), page_id).limit(max_pages)
    sample = pages.select(page_id, html).dropna().join(F.broadcast(ids), page_id).limit(max_pages)
    rows = sorted(sample.collect())
    learnt = lessons([blocks(r[html]) for r in rows]) or lessons([blocks(EXAMPLE)] * 64)
    labeller = Labeller()
    labeller.fit(learnt)
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller, html: str = "html", text: str = "text") -> DataFrame:
    """`pages` with the main text in `text`: the article's blocks, two line feeds between them.

    White space within a block is one space and character references are decoded. A page without
    an article, or a null one, has an empty text. An input column named `text` is replaced."""
    pages = pages.drop(text) if text != html else pages
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tidings.llm.block_labeller import features

        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                cut = [blocks(h or "") for h in part.column("_html").to_pylist()]
                every = features([b for page in cut for b in page])
                ends = [0]
                for page in cut:
                    ends.append(ends[-1] + len(page))
                chosen = sent.value.label([every[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)])
                texts = [
                    "\n\n".join(b.text for b, keep in zip(page, own, strict=False) if keep)
                    for page, own in zip(cut, chosen, strict=True)
                ]
                names = [n for n in batch.schema.names if n != "_html"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, text]
                )

    schema = pages.drop(text).withColumn(text, F.lit("")).schema
    return pages.withColumn("_html", F.col(html)).drop(text).mapInArrow(run, schema)
