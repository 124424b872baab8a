"""Extract the main text of web pages by diffing each against neighbouring pages on the same host.

Pages with adjacent URL paths share a template. Their lines are aligned by longest common
subsequence (LCS), and shared lines are removed. Diffing cannot detect page-specific boilerplate,
such as reader comments, or handle single-page hosts, so markup-based filtering is applied last.

Pages are compared as sketches of line hashes, sorted globally and partitioned into equal-sized
blocks. This distributes very large hosts across many tasks and avoids sorting any text.
"""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    expr,
    lower,
    regexp_extract,
    transform,
    xxhash64,
)

from filmstrata.llm.frames import join_lookup, null_to_empty, eager_shuffle_cleanup
from filmstrata.llm.html_lines import (
    ARTICLE,
    CERTAIN,
    FURNITURE,
    LINK,
    MAIN,
    PROSE,
    extract_text_lines,
)
from filmstrata.operators.ordering import with_global_row_number

BLOCK_PAGES = 256

_NUM_REFERENCE_PAGES = 2
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"


def extract_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return (page_id, url, text, n_shared_lines) for every input row (page_id, url, html).

    The text has one line per HTML block, in page order. `n_shared_lines` counts the lines removed
    by diffing. `block_pages` sets the amount of work per task and does not affect the result.

    Null html produces empty text, and a page without a host has no reference pages. Pages on the
    same host with identical lines, including duplicate rows, are not diffed against each other and
    get the same result. Other columns are ignored, and empty input produces an empty result.
    """
    parsed = _parse_pages(pages)
    sketches = parsed.groupBy("sketch", "host", "hashes", "flags").agg(
        F.min("path").alias("path")
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        ordered = with_global_row_number(
            sketches, ["host", "path", "sketch"], "position"
        )
        neighbour_range = f"sequence(position - {_NUM_REFERENCE_PAGES}, position + {_NUM_REFERENCE_PAGES})"
        blocks = expr(
            f"explode(array_distinct(transform({neighbour_range}, p -> p div {block_pages})))"
        )
        line_selections = (
            ordered.withColumn("block", blocks)
            .withColumn("at_home", expr(f"position div {block_pages} = block"))
            .groupBy("block")
            .applyInArrow(
                _classify_block_lines,
                "sketch binary, kept array<int>, n_shared_lines bigint",
            )
        )
        classified = join_lookup(parsed, line_selections, ["sketch"], "left")
    text = array_join(transform("kept", lambda index: col("lines")[index]), "\n")
    return classified.select("page_id", "url", text.alias("text"), "n_shared_lines")


def _parse_pages(pages: DataFrame) -> DataFrame:
    @arrow_udf("struct<lines: array<string>, flags: array<tinyint>>")
    def parse_html(html_batch: pa.Array) -> pa.Array:
        page_type = pa.struct(
            [("lines", pa.list_(pa.string())), ("flags", pa.list_(pa.int8()))]
        )
        return pa.array(
            [extract_text_lines(html.as_py()) for html in html_batch], page_type
        )

    url = null_to_empty("url")
    return (
        pages.select("page_id", "url", parse_html(null_to_empty("html")).alias("page"))
        .select(
            "page_id",
            "url",
            "page.*",
            lower(regexp_extract(url, _URL, 1)).alias("host"),
            regexp_extract(url, _URL, 2).alias("path"),
            transform("page.lines", lambda line: xxhash64(line)).alias("hashes"),
        )
        .withColumn("sketch", expr("unhex(md5(string(struct(host, hashes, flags))))"))
    )


def _classify_block_lines(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    pages = block.select(["host", "path", "hashes", "flags", "at_home"]).to_pylist()
    kept_indices, removed_counts = [], []
    for page_index, page in enumerate(pages):
        if page["at_home"]:
            template_lines = find_template_lines(
                page["hashes"], page["flags"], _find_reference_pages(pages, page_index)
            )
            kept_indices.append(_select_article_lines(page["flags"], template_lines))
            removed_counts.append(len(template_lines))
    return pa.table(
        {
            "sketch": block["sketch"].filter(block["at_home"]),
            "kept": pa.array(kept_indices, pa.list_(pa.int32())),
            "n_shared_lines": pa.array(removed_counts, pa.int64()),
        }
    )


def _find_reference_pages(pages: list[dict], page_index: int) -> list[list[int]]:
    """Return the line hashes of the same-host neighbours with the longest common path prefix."""
    host = pages[page_index]["host"]
    path = pages[page_index]["path"]
    neighbour_range = range(
        max(0, page_index - _NUM_REFERENCE_PAGES),
        min(len(pages), page_index + _NUM_REFERENCE_PAGES + 1),
    )
    candidates = [
        i
        for i in neighbour_range
        if i != page_index and host and pages[i]["host"] == host
    ]
    prefix_lengths = {
        i: len(os.path.commonprefix([path, pages[i]["path"]])) for i in candidates
    }
    candidates.sort(key=lambda i: (-prefix_lengths[i], abs(i - page_index)))
    return [pages[i]["hashes"] for i in candidates[:_NUM_REFERENCE_PAGES]]


def find_template_lines(
    line_hashes: list[int], flags: list[int], reference_pages: list[list[int]]
) -> set[int]:
    """Return the indices of the template lines a page shares with its reference pages.

    Articles can also quote or copy each other, so a reference page that matches all the content is
    ignored. Prose counts as template only if it appears in every remaining reference page, and
    never if it is flagged as article or main content.
    """
    content_lines = {i for i, flag in enumerate(flags) if not flag & FURNITURE}
    content_lines = {i for i in content_lines if flags[i] & PROSE} or content_lines
    alignments = [
        set(common_subsequence(line_hashes, reference)) for reference in reference_pages
    ]
    alignments = [
        alignment for alignment in alignments if not content_lines <= alignment
    ]

    def is_template(index: int) -> bool:
        if flags[index] & (FURNITURE | PROSE) != PROSE:
            return True
        return not flags[index] & (ARTICLE | MAIN) and all(
            index in alignment for alignment in alignments
        )

    return set(filter(is_template, set().union(*alignments)))


def _select_article_lines(flags: list[int], template_lines: set[int]) -> list[int]:
    """Return the indices of content lines, excluding template lines and boilerplate.

    The selection is narrowed to the article if one is marked, or to the main content if it holds
    at least half the non-link lines. If nothing remains, suspected boilerplate around an article
    is treated as a wrapper and the article is kept.
    """
    non_template_lines = [i for i in range(len(flags)) if i not in template_lines]
    content_lines = [i for i in non_template_lines if not flags[i] & FURNITURE]
    text_lines = [i for i in content_lines if not flags[i] & LINK]
    main_lines = [i for i in text_lines if flags[i] & MAIN]
    return (
        [i for i in content_lines if flags[i] & ARTICLE]
        or (main_lines if 2 * len(main_lines) >= len(text_lines) else text_lines)
        or [i for i in non_template_lines if flags[i] & (ARTICLE | CERTAIN) == ARTICLE]
    )


def common_subsequence(lines: Sequence[int], reference: Sequence[int]) -> list[int]:
    """Return the indices in `lines` of an LCS with `reference`, using linear memory."""
    common_lines = set(lines).intersection(reference)
    indices = [i for i, line in enumerate(lines) if line in common_lines]
    aligned = _align(
        [lines[i] for i in indices],
        [line for line in reference if line in common_lines],
    )
    return [indices[i] for i in aligned]


def _align(a: list[int], b: list[int]) -> list[int]:
    """Return LCS indices in `a`: match the common prefix and suffix, then apply Hirschberg."""
    prefix_len = len(os.path.commonprefix([a, b]))
    suffix_len = len(os.path.commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    x = a[prefix_len : len(a) - suffix_len]
    y = b[prefix_len : len(b) - suffix_len]
    if len(x) <= 1 or not y:
        middle_indices = [0] if x and x[0] in y else []
    else:
        x_split = len(x) // 2
        y_split = int(
            np.argmax(
                _lengths(x[:x_split], y) + _lengths(x[x_split:][::-1], y[::-1])[::-1]
            )
        )
        middle_indices = [
            *_align(x[:x_split], y[:y_split]),
            *(x_split + i for i in _align(x[x_split:], y[y_split:])),
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle_indices),
        *range(len(a) - suffix_len, len(a)),
    ]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length of `a` with each prefix of `b`."""
    b_array = np.array(b)
    dp_row = np.zeros(len(b) + 1, np.int32)
    for line in a:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (b_array == line))
        )
    return dp_row
