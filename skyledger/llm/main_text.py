"""The main text of web pages: the article without what stands around it.

Each page names the element that holds most of its article.  The pages of a host
then vote, so that a page whose comments or notices outweigh its article follows
the others, and every page is read again at the place that won."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyledger.llm.html_blocks import Block, Element, page_blocks
from skyledger.llm.texts import small_batches
from skyledger.operators.joins import join_lookup
from skyledger.sources.tables import read_table

PAGES_AT_ONCE = 64

_VOTE = StructType([StructField("path", StringType()), StructField("n_chars", LongType())])


def article_blocks(page: str) -> list[Block]:
    """Blocks that no menu, notice or other part around the article holds."""
    return [block for block in page_blocks(page) if not block.element.around]


def best_container(blocks: list[Block]) -> Element | None:
    """The element that holds most of the article.

    A block counts for its container in full and for each element further out
    by half as much; text in links counts against it.  An ``article`` element
    stands for all it holds.  Headings beside the container belong to it."""
    scores: dict[int, float] = {}
    elements: dict[int, Element] = {}
    for block in blocks:
        element, share = block.container, len(block.text) - 2.0 * block.link_chars
        while element is not None:
            scores[id(element)] = scores.get(id(element), 0.0) + share
            elements[id(element)] = element
            element, share = element.parent, share / 2
    if not scores:
        return None
    best = elements[max(scores, key=scores.__getitem__)]
    element = best
    while element is not None and element.tag != "article":
        element = element.parent
    if element is not None:
        return element
    while best.parent is not None and all(
        block.is_heading or _inside(block.element, best) for block in blocks if _inside(block.element, best.parent)
    ):
        best = best.parent
    return best


def _inside(element: Element | None, container: Element) -> bool:
    while element is not None and element is not container:
        element = element.parent
    return element is not None


def text_at(blocks: list[Block], path: str | None) -> str:
    """The blocks inside the elements of that path, two line feeds between them;
    where a page has no such element, those inside its own best container."""
    found = [b for b in blocks if path and (b.element.path == path or b.element.path.startswith(path + ">"))]
    if not found:
        best = best_container(blocks)
        found = [b for b in blocks if best is not None and _inside(b.element, best)]
    return "\n\n".join(block.text for block in found)


def _host(url: Column) -> Column:
    """The host of a web address in lower case; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


@F.arrow_udf(_VOTE)
def _vote(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("path", pa.string()), ("n_chars", pa.int64())])
    for batch in small_batches(pages, PAGES_AT_ONCE):
        votes = []
        for page in batch:
            blocks = article_blocks(page.as_py() or "")
            best = best_container(blocks)
            size = sum(len(b.text) for b in blocks if _inside(b.element, best)) if best else 0
            votes.append({"path": best.path, "n_chars": size} if best else None)
        yield pa.array(votes, kind)


@F.arrow_udf(StringType())
def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, paths in batches:
        for first in range(0, len(pages), PAGES_AT_ONCE):
            part = zip(pages[first : first + PAGES_AT_ONCE], paths[first : first + PAGES_AT_ONCE])
            yield pa.array([text_at(article_blocks(p.as_py() or ""), path.as_py()) for p, path in part], pa.string())


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """For each host, the ``path`` that most of its pages name; of equally many,
    the one with more text."""
    votes = pages.select(_host(F.col(url)).alias("host"), _vote.asNondeterministic()(F.col(html)).alias("vote"))
    counted = (
        votes.filter("host IS NOT NULL AND vote IS NOT NULL")
        .groupBy("host", "vote.path")
        .agg(F.count("*").alias("n"), F.sum("vote.n_chars").alias("n_chars"))
    )
    return counted.groupBy("host").agg(F.max(F.struct("n", "n_chars", "path")).alias("won")).select("host", "won.path")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """Add ``output``, the main text of each page; an existing column is replaced.

    Blocks are in page order with an empty line between them.  Pages that are
    NULL or empty, or have no article, give the empty text.  Pages without a
    host are judged on their own."""
    columns = pages.columns + [output] * (output not in pages.columns)
    paths = host_paths(pages, url, html).toDF("_host", "_path")
    placed = join_lookup(pages.withColumn("_host", _host(F.col(url))), paths, ["_host"], "left")
    return placed.withColumn(output, _extract.asNondeterministic()(html, "_path")).select(columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
