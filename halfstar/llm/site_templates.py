"""Extract the main text of web pages by removing template content repeated across their site.

Based on Gibson, Punera and Tomkins, "The Volume and Evolution of Web Page Templates" (2005). Every
subtree is hashed, Spark counts how many pages of a host contain it, and recurring subtrees are
removed. Markup heuristics handle what counts cannot: reader comments, which never recur, and
boilerplate on hosts with few pages. Counting shuffles only digests, and never by host alone.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.page_outline import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    MAIN,
    TITLE,
    Element,
    Outline,
    parse_outline,
)
from halfstar.llm.rows import unpack_row
from halfstar.llm.texts import lengths_to_offsets, map_text_batches, sanitised_text
from halfstar.llm.url_filter import url_host
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize, materialize_with_metrics, tidies_up

COUNTS_SCHEMA = "array<struct<key: long, pages: long, share: double>>"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for removing a subtree that occurs on ``min_pages`` or more pages of its host.

    Real content can repeat too, so a subtree inside a page's main text must also occur on at least
    the fraction ``min_share`` of the host's pages. Inside a marked-up article, it must additionally
    occur on at least ``min_article_pages`` pages.
    """

    min_pages: int = 3
    min_share: float = 2 / 3
    min_article_pages: int = 5


@tidies_up
def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    broadcast_subtrees: int = 2_000_000,
) -> DataFrame:
    """Replace each page's full ``html`` with its main ``text``, one line per block.

    ``template_chars`` is the number of characters removed because they recur on the host of
    ``url``. Pages with the same article count once, so copies and duplicate rows never turn an
    article into a template, and each still gets its text. Up to ``broadcast_subtrees`` recurring
    subtrees are broadcast to avoid shuffling the pages; above that, pages are joined to their
    subtree counts, with the same result.

    A null or empty ``html`` yields an empty text. Pages whose URL is null or has no host belong to
    no site and are cleaned using markup only. Other columns are preserved, but existing ``text``
    and ``template_chars`` columns are overwritten. An empty input returns no rows. A task needs
    memory of a few times the size of its largest page.
    """
    row = struct("*").withField("html", lit(""))
    html = col("html").alias("text")
    packed_df = pages.select(row.alias("row"), _site_key().alias("site"), html)
    page_key = xxhash64("site", "text").alias("page")
    hashed_df = packed_df.dropna(subset="site").select(
        "site", page_key, _subtree_digests().alias("found")
    )
    hashed_df = materialize(hashed_df.select("site", "page", "found.*"))
    occurrences_df = hashed_df.withColumn("key", explode("digests")).selectExpr(
        "site", "page", "article", "key ^ site AS key"
    )
    recurring_df, metrics = materialize_with_metrics(
        _find_recurring_subtrees(hashed_df, occurrences_df, rules), n=count("*")
    )

    if metrics["n"] <= broadcast_subtrees:
        broadcast_df = recurring_df
        packed_df = packed_df.withColumn("counts", lit(None).cast(COUNTS_SCHEMA))
    else:
        by_page = lookup(occurrences_df, recurring_df, ["key"], "inner").groupBy("page")
        counts = sort_array(collect_set(struct(*recurring_df.columns))).alias("counts")
        packed_df = lookup(
            packed_df.select("*", page_key), materialize(by_page.agg(counts)), ["page"]
        )
        broadcast_df = recurring_df.limit(0)
    cleaned_df = packed_df.withColumn("main", _extract_main_text(broadcast_df, rules))
    new_columns = {name: col("main")[name] for name in ("text", "template_chars")}
    return unpack_row(cleaned_df, **new_columns).drop("html")


def _site_key() -> Column:
    return when(url_host() != "", xxhash64(url_host()))


def _subtree_digests() -> Column:
    """Return a page's distinct subtree ``digests`` and a hash of its markup-derived ``article``."""

    def hash_pages(htmls: pa.Array) -> pa.Array:
        article_hashes, digests = [], []
        for html in htmls:
            outline = parse_outline(html.as_py())
            ones = np.ones(len(outline.elements))
            text, _ = _Page(outline, ones, 0 * ones, TemplateRules()).main_text()
            article_hashes.append(xxhash.xxh3_64_intdigest(text.encode()) - 2**63)
            digests.append(list({element.digest for element in outline.elements}))
        fields = [
            pa.array(article_hashes, pa.int64()),
            pa.array(digests, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["article", "digests"])

    return map_text_batches(hash_pages, "article long, digests array<long>")


def _find_recurring_subtrees(
    hashed_df: DataFrame, occurrences_df: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each recurring subtree's per-site ``key``, ``pages`` count and ``share`` of pages."""
    site_sizes_df = materialize(
        hashed_df.groupBy("site").agg(count_distinct("article").alias("site_pages"))
    )
    counts_df = occurrences_df.groupBy("site", "key").agg(
        count_distinct("article").alias("pages")
    )
    frequent_df = materialize(counts_df.filter(col("pages") >= max(rules.min_pages, 2)))
    return lookup(frequent_df, site_sizes_df, ["site"]).selectExpr(
        "key", "pages", "pages / site_pages share"
    )


def _extract_main_text(broadcast_df: DataFrame, rules: TemplateRules) -> Column:
    """Extract the main text using each row's ``counts``, falling back to ``broadcast_df`` if null."""

    def append_sentinel(fields: list[pa.Array]) -> list[np.ndarray]:
        # The sentinel entry is the default for every subtree that doesn't recur.
        return [
            np.append(field, sentinel) for field, sentinel in zip(fields, (0, 1, 0))
        ]

    sorted_counts = broadcast_df.toArrow().sort_by("key")
    broadcast_counts = broadcast_df.sparkSession.sparkContext.broadcast(
        append_sentinel(sorted_counts.columns)
    )

    def clean_pages(sites: pa.Array, htmls: pa.Array, row_counts: pa.Array) -> pa.Array:
        results = []
        for site, html, counts in zip(sites.to_pylist(), htmls, row_counts):
            keys, page_counts, shares = (
                append_sentinel(counts.values.flatten())
                if counts.is_valid
                else broadcast_counts.value
            )
            outline = parse_outline(html.as_py())
            lookup_keys = np.array(
                [e.digest ^ (site or 0) for e in outline.elements], np.int64
            )
            indices = keys[:-1].searchsorted(lookup_keys)
            indices[keys[indices] != lookup_keys] = -1
            results.append(
                _Page(outline, page_counts[indices], shares[indices], rules).main_text()
            )
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_chars": pa.int64()})
        )

    clean_pages_udf = arrow_udf(
        clean_pages, "text string, template_chars long"
    ).asNondeterministic()
    return clean_pages_udf("site", sanitised_text(), "counts")


class _Page:
    """A page outline, with the count and fraction of its host's pages that contain each element."""

    def __init__(
        self,
        outline: Outline,
        pages: np.ndarray,
        shares: np.ndarray,
        rules: TemplateRules,
    ):
        self.outline = outline
        self.pages = pages
        self.rules = rules
        self.is_sitewide = (pages > 1) & (shares >= rules.min_share)
        self.chars = np.array([len(block) for block in outline.blocks], np.int64)
        self.offsets = lengths_to_offsets(self.chars)
        self.furniture = self._blocks_of(filter(self._is_furniture, outline.elements))

    def main_text(self) -> tuple[str, int]:
        """Return the main text and the number of recurring characters removed."""
        is_recurring = self._blocks_where(self.pages > 1)
        if articles := self._marked_articles():
            keep_mask = self._blocks_of(self._with_title(articles)) & ~self.furniture
            is_frequent = self.pages >= self.rules.min_article_pages
            content_mask = keep_mask & ~self._blocks_where(
                self.is_sitewide & is_frequent
            )
            # If most of an article recurs, treat the pages as versions of it rather than a template.
            keep_mask = (
                content_mask
                if 2 * self.chars[content_mask].sum() >= self.chars[keep_mask].sum()
                else keep_mask
            )
        else:
            is_menu = 2 * np.array(self.outline.link_chars) > self.chars
            keep_mask = self._densest_stretch() | ~(is_recurring | is_menu)
            keep_mask &= ~self.furniture & ~self._blocks_where(self.is_sitewide)
        text = "\n".join(itertools.compress(self.outline.blocks, keep_mask))
        return text, int(self.chars[is_recurring & ~keep_mask].sum())

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate, excluding forms and layout containers that wrap the main content."""
        if element.role != FURNITURE or element.holds & MAIN:
            return False
        size = self.offsets[element.end] - self.offsets[element.first]
        return not (element.holds & TITLE and 2 * size > self.offsets[-1])

    def _marked_articles(self) -> list[Element]:
        """Return the least repeated elements of the highest-priority role, to exclude teasers."""
        for role in (ARTICLE, MAIN, CONTENT):
            candidates = [
                (element, page_count)
                for element, page_count in zip(self.outline.elements, self.pages)
                if element.role == role
                and not self.furniture[element.first : element.end].all()
            ]
            if candidates:
                min_count = min(page_count for _, page_count in candidates)
                return [
                    element
                    for element, page_count in candidates
                    if page_count == min_count
                ]
        return []

    def _with_title(self, articles: list[Element]) -> list[Element]:
        """Add the non-recurring title that directly precedes each untitled article, if any."""
        untitled_starts = {
            article.first for article in articles if not article.holds & TITLE
        }
        unique_elements = (
            itertools.compress(self.outline.elements, self.pages == 1)
            if untitled_starts
            else ()
        )
        return [
            *articles,
            *(
                e
                for e in unique_elements
                if e.role == TITLE and e.end in untitled_starts
            ),
        ]

    def _densest_stretch(self) -> np.ndarray:
        """Return a block mask spanning the same-kind siblings with the most page-specific text."""
        weights, block_ranges = Counter(), {}
        for element, page_count, is_sitewide in zip(
            self.outline.elements, self.pages, self.is_sitewide
        ):
            if (
                element.own_chars
                and not is_sitewide
                and not self.furniture[element.first]
            ):
                weights[element.kind] += element.own_chars / page_count
                start, _ = block_ranges.get(element.kind, (element.first, None))
                block_ranges[element.kind] = start, element.end
        block_mask = np.zeros(len(self.chars), bool)
        for kind, _ in weights.most_common(1):
            block_mask[slice(*block_ranges[kind])] = True
        return block_mask

    def _blocks_where(self, element_mask: np.ndarray) -> np.ndarray:
        return self._blocks_of(itertools.compress(self.outline.elements, element_mask))

    def _blocks_of(self, elements: Iterable[Element]) -> np.ndarray:
        block_mask = np.zeros(len(self.chars), bool)
        for element in elements:
            block_mask[element.first : element.end] = True
        return block_mask
