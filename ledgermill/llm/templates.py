"""Extract the main text of web pages by removing each site's template.

Each block element is hashed with its subtree, Spark counts the hashes per host, and subtrees that recur across many
of a host's pages are removed. Counting cannot detect boilerplate that varies by page, such as reader comments, or
the layout of a single-page host, so elements that the markup identifies as boilerplate are removed too.
"""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.markup import PROSE_TAGS, Element, Page, digest
from ledgermill.llm.ragged import RaggedArray
from ledgermill.llm.tasks import make_struct_array, make_text_udf, with_struct_fields
from ledgermill.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    lookup_join,
    salted_join,
)
from ledgermill.workspace import checkpointed, stored

# Tags that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
# Class, id or role words for boilerplate within or after an article. Its content varies from page to page.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments complementary contentinfo "
    "footer menu nav navbar navigation newsletter notice pagination promo related replies reply share sidebar "
    "sponsored subscribe".split()
)
# Words that indicate page layout, but inside an article may describe its subject instead.
_LAYOUT_BOILERPLATE_WORDS = frozenset(
    "alert aside banner consent cookie cookies copyright disclaimer foot gdpr header masthead modal popup sharing side "
    "social sponsor toolbar topbar widget".split()
)
# Words that only describe a block's position or shape.
_GENERIC_WORDS = frozenset(
    "area articles bar block bottom box button buttons container inline item js left links list main page panel posts "
    "reader right section site slot stories top unit user wrap wrapper".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_MAIN_CONTENT_PATTERN = re.compile(
    r"""role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody""", re.IGNORECASE
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"


def _contains_most_text(element: Element, page: Page) -> bool:
    """Return whether the element contains more than half of the page's non-link text."""
    return (
        2 * (element.chars - element.link_chars)
        > page.root.chars - page.root.link_chars
    )


def _has_boilerplate_name(element: Element, in_content: bool) -> bool:
    """Return whether any class, id or role consists entirely of boilerplate words, ignoring generic words.

    For example, ``ad-slot`` matches, but ``has-ads`` and ``related-work`` do not.
    """
    for name in " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes)).split():
        words = {word.lower() for word in _WORD_PATTERN.findall(name)} - _GENERIC_WORDS
        if (
            words
            and not words - _INLINE_BOILERPLATE_WORDS - _LAYOUT_BOILERPLATE_WORDS
            and (not in_content or words & _INLINE_BOILERPLATE_WORDS)
        ):
            return True
    return False


def _is_boilerplate(element: Element, page: Page, in_content: bool) -> bool:
    if (
        element.tag in ("html", "body")
        or element.has_title
        and _contains_most_text(element, page)
    ):
        return False
    if element.has_story:
        return element.tag in _BOILERPLATE_TAGS - {"form"}
    if element.tag in _BOILERPLATE_TAGS or _HIDDEN_PATTERN.search(element.attributes):
        return True
    if (
        element.attributes
        and (element.is_block or not in_content)
        and _has_boilerplate_name(element, in_content)
    ):
        return True
    is_menu = (
        element.is_block
        and element.links > 2
        and element.link_chars > 0.8 * element.chars
    )
    return not in_content and (is_menu or element.tag == "header")


def _find_titled_container(page: Page, removed_mask: list[bool]) -> list[Element]:
    """Find the innermost ``div`` or ``td`` containing a title and most of the remaining paragraph text.

    Falls back to all remaining non-title text if there is no paragraph text.
    """
    in_title, in_paragraph = (
        page.covered(elem for elem in page.elements if elem.tag == tag)
        for tag in ("h1", "p")
    )
    sizes = [
        len(piece.strip()) if piece and not any(skip) else 0
        for piece, *skip in zip(page.pieces, removed_mask, in_title)
    ]
    paragraph_sizes = [size * inside for size, inside in zip(sizes, in_paragraph)]
    prefix_sums = list(
        accumulate(paragraph_sizes if any(paragraph_sizes) else sizes, initial=0)
    )
    return [
        element
        for element in page.elements
        if element.tag in ("div", "td") and element.has_title
        if 2 * (prefix_sums[element.end] - prefix_sums[element.start]) > prefix_sums[-1]
    ][:1]


def _read(
    page: Page,
    frequent: Container[int],
    constant: Container[int],
    recurring: Container[int],
) -> tuple[str, set[int]]:
    """Return the main text and the hashes of subtrees that could change it if they were also ``recurring``."""
    articles = [element for element in page.elements if element.tag == "article"]
    main_elements = [
        element
        for element in page.elements
        if element.tag == "main" or _MAIN_CONTENT_PATTERN.search(element.attributes)
    ]
    in_article = page.covered(articles)
    in_content = page.covered(articles + main_elements)

    def is_protected(element: Element) -> bool:
        return (
            element.tag in PROSE_TAGS
            or in_article[element.start]
            or _contains_most_text(element, page)
        )

    def is_template_candidate(element: Element) -> bool:
        return element.is_block and not element.has_story and not is_protected(element)

    def is_template(element: Element) -> bool:
        meets_threshold = element.is_block and element.subtree in (
            constant if is_protected(element) else frequent
        )
        return (
            meets_threshold
            or element.subtree in recurring
            and is_template_candidate(element)
        )

    removed_mask = page.covered(
        element
        for element in page.elements
        if is_template(element)
        or _is_boilerplate(element, page, in_content[element.start])
    )
    fallback_scope = (
        [] if articles or main_elements else _find_titled_container(page, removed_mask)
    )
    output_mask = remaining_mask = [not removed for removed in removed_mask]
    for scope in (
        [article for article in articles if article.has_title],
        main_elements,
        articles,
        fallback_scope,
    ):
        if scope := [
            element for element in scope if not removed_mask[element.start - 1]
        ]:
            if not any(element.has_title for element in scope):
                scope += [element for element in page.elements if element.tag == "h1"]
            output_mask = [
                inside and not removed
                for inside, removed in zip(page.covered(scope), removed_mask)
            ]
            break
    # All remaining text affects which fallback container is selected as the article.
    relevant_mask = remaining_mask if fallback_scope else output_mask
    candidates = filter(is_template_candidate, page.elements)
    return page.text(output_mask), {
        elem.subtree for elem in candidates if any(relevant_mask[elem.start : elem.end])
    }


def extract_page_text(
    page: Page,
    frequent: Container[int] = (),
    constant: Container[int] = (),
    recurring: Container[int] = (),
) -> str:
    """Return the page text without template blocks or boilerplate, limited to the article if the markup has one.

    Articles can legitimately share sentences, so prose, blocks containing most of the page's text, and anything inside
    an ``<article>`` count as template only if ``constant``. Other blocks need only be ``frequent`` or ``recurring``.
    """
    return _read(page, frequent, constant, recurring)[0]


def _fingerprint_pages(sources: RaggedArray) -> pa.Array:
    digests, subtrees = [], []
    for source in sources:
        page = Page(source.tobytes().decode(errors="replace"))
        digests.append(digest(extract_page_text(page)))
        subtrees.append(
            sorted({element.subtree for element in page.elements if element.is_block})
        )
    return make_struct_array(
        story=pa.array(digests, pa.int64()),
        subtrees=pa.array(subtrees, pa.list_(pa.int64())),
    )


def _extract_texts(
    sources: pa.Array, frequent: pa.Array, constant: pa.Array, recurring: pa.Array
) -> pa.Array:
    texts, candidates = [], []
    for source, *hash_lists in zip(
        RaggedArray.from_binary(sources),
        *map(RaggedArray.from_lists, (frequent, constant, recurring)),
    ):
        page = Page(source.tobytes().decode(errors="replace"))
        text, subtrees = _read(page, *(set(hashes.tolist()) for hashes in hash_lists))
        texts.append(text)
        candidates.append(sorted(subtrees))
    return make_struct_array(
        text=pa.array(texts, pa.string()),
        suspects=pa.array(candidates, pa.list_(pa.int64())),
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        "html",
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1).alias("host"),
    )


@dataclass(frozen=True)
class SiteTemplates:
    """Template subtree hashes by ``host``.

    ``lists`` holds each host's ``frequent`` and ``constant`` arrays. ``recurring`` has a row per host and ``subtree``.
    """

    lists: DataFrame
    recurring: DataFrame


def detect_site_templates(
    pages: DataFrame,
    frequent: tuple[int, float] = (2, 0.4),
    constant: tuple[int, float] = (6, 0.9),
    recurring: int = 50,
) -> SiteTemplates:
    """Find each host's ``frequent`` subtree hashes, their ``constant`` subset, and its ``recurring`` hashes.

    The first two thresholds are (minimum count, minimum fraction) of the host's pages. The third is only a minimum
    count, which catches template blocks on hosts with many layouts. Pages are deduplicated by article text so that
    copies never turn an article into a template, and pages without a host are excluded. Each list's size is bounded
    by the average number of subtrees per page divided by the minimum fraction. The number of recurring subtrees grows
    with the host, so they are kept as rows.
    """
    fingerprint = make_text_udf(
        _fingerprint_pages, "struct<story: long, subtrees: array<long>>"
    )("html")
    fingerprints = with_struct_fields(
        _with_host(pages).where("host <> ''"), fingerprint, "story", "subtrees"
    )
    deduped = fingerprints.groupBy("host", "story").agg(
        F.min("subtrees").alias("subtrees")
    )
    # Append a null sentinel to each page to count pages per host in the same pass.
    exploded = deduped.select(
        "host",
        F.explode(F.array_append("subtrees", F.lit(None).cast("long"))).alias(
            "subtree"
        ),
    )
    counts = checkpointed(
        exploded.groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= min(frequent[0], recurring))
    )
    host_totals = counts.where("subtree IS NULL").selectExpr("host", "count AS pages")
    subtree_stats = salted_join(
        counts.where("subtree IS NOT NULL"), host_totals, ["host"], "subtree"
    )
    is_constant = (F.col("count") >= constant[0]) & (
        F.col("count") >= constant[1] * F.col("pages")
    )
    hash_lists = checkpointed(
        subtree_stats.where(
            (F.col("count") >= frequent[0])
            & (F.col("count") >= frequent[1] * F.col("pages"))
        )
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("frequent"),
            F.collect_list(F.when(is_constant, F.col("subtree"))).alias("constant"),
        )
    )
    return SiteTemplates(
        hash_lists,
        counts.where(F.col("subtree").isNotNull() & (F.col("count") >= recurring)).drop(
            "count"
        ),
    )


def extract_main_text(
    pages: DataFrame,
    templates: SiteTemplates,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, one line per block in page order.

    Null, empty or boilerplate-only HTML yields empty text, and malformed HTML is parsed on a best-effort basis.
    Duplicate rows are preserved, and other columns are ignored. The full set of pages is shuffled only if the template
    lists exceed ``broadcast_bytes``. A page is parsed again only if a recurring block remains after the first pass.
    """
    extract_udf = F.arrow_udf(
        _extract_texts, "struct<text: string, suspects: array<long>>"
    )
    joined = lookup_join(
        _with_host(pages), templates.lists, ["host"], "page_id", broadcast_bytes
    )
    empty_array = F.array().cast("array<long>")
    first_pass = with_struct_fields(
        joined,
        extract_udf("html", "frequent", "constant", empty_array),
        "text",
        "suspects",
    )
    if templates.recurring.isEmpty():
        return first_pass.select("page_id", "url", "text")
    has_candidates = F.size("suspects") > 0
    reparse_cols = {
        name: F.when(has_candidates, F.col(name))
        for name in ("html", "frequent", "constant")
    }
    # Materialise to keep the generated row ids stable. They distinguish rows with duplicate or null page ids.
    first_pass = stored(
        first_pass.withColumns(
            {**reparse_cols, "row": F.monotonically_increasing_id()}
        ),
        "first-reading",
    )
    candidates = first_pass.select(
        "row", "host", F.explode("suspects").alias("subtree")
    )
    matches = salted_join(candidates, templates.recurring, ["host", "subtree"], "row")
    recurring_by_page = matches.groupBy("row").agg(
        F.collect_list("subtree").alias("recurring")
    )
    has_recurring = F.col("recurring").isNotNull()
    reparsed_text = extract_udf(
        F.when(has_recurring, F.col("html")), "frequent", "constant", "recurring"
    )["text"]
    second_pass = first_pass.where(has_candidates).join(
        recurring_by_page.hint("merge"), "row", "left"
    )
    second_pass = second_pass.select(
        "page_id",
        "url",
        F.when(has_recurring, reparsed_text).otherwise(F.col("text")).alias("text"),
    )
    return (
        first_pass.where(~has_candidates)
        .select("page_id", "url", "text")
        .union(second_pass)
    )
