"""Extract the main text of web pages by removing boilerplate repeated across a host.

Each page is tokenized into words, with a template slot token at both ends of every block. A suffix
array over a host's concatenated token streams finds the long substrings shared by distinct pages.
Blocks covered by these substrings are boilerplate; unique blocks are kept.

Large hosts are split into partitions, each with its own suffix array. A substring that is frequent
on the host is frequent in at least one partition, so candidates from all partitions are merged and
then counted across all of the host's pages. Every page is therefore filtered using exact host-wide
counts. Pages are parsed and shuffled only once.

Repetition alone is not sufficient. Reader comments and one-off ads are unique, and a single-page
host has no repeats, so a final markup filter drops unique blocks that lie outside the article.
Hosts also republish and quote their own articles, so text is removed from an article body only if
it appears on most of the host's pages.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from carveout.llm.cluster import is_small, checkpoint_to_storage
from carveout.llm.markup import BLOCKS_TYPE, Block, split_into_blocks
from carveout.llm.suffixes import find_shared_substrings
from carveout.llm.texts import (
    TextBlock,
    counts_to_offsets,
    range_coverage_mask,
    mix_hash64,
    apply_text_udf,
    expand_group_indices,
    segment_sums,
    window_hashes,
)
from carveout.operators.joins import lookup_join

REPEAT_TOKENS = 8
MIN_COVERAGE = 0.7

# Minimum (count, fraction) of a host's pages for a substring to be repeated or site-wide.
REPEATED_THRESHOLDS = (2, 0.02)
SITE_WIDE_THRESHOLDS = (4, 0.5)

# A page is a duplicate if less than this fraction of its article remains without site-wide blocks.
ORIGINAL_SHARE = 0.1
# The article is the headline's innermost container with at least this fraction of the unique text.
ARTICLE_SHARE = 0.4

PAGES_PER_ARRAY = 256
HTML_BYTES_PER_ARRAY = 32 * 1024 * 1024

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_REPEAT_COUNTS_SCHEMA = (
    "host bigint, host_pages bigint, arrays bigint, substring bigint, pages bigint"
)


def extract_main_text(
    pages: DataFrame, pages_per_array: int = PAGES_PER_ARRAY
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages`` (page_id, url, html).

    ``text`` contains the retained blocks in page order, one per line. ``repeated_blocks`` counts
    the blocks removed as boilerplate, and ``marked_blocks`` those then removed by the markup filter.

    HTML is never truncated. Null, empty or malformed HTML yields whatever text can be parsed, or an
    empty string. Pages whose URL has no host are grouped as a single host. Each row is treated as a
    separate page regardless of its id: duplicate rows are retained and each keeps its article.
    Other columns are ignored.

    Args:
        pages_per_array: Target number of pages per suffix array. Does not affect the result as
            long as each partition of a split host has at least 100 pages.
    """
    host_key = F.xxhash64(
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    )
    num_arrays = F.greatest(
        F.ceil(F.count("*") / pages_per_array),
        F.ceil(F.sum(F.octet_length("html")) / HTML_BYTES_PER_ARRAY),
    )
    host_sizes = pages.groupBy(host_key.alias("host")).agg(
        F.count("*").alias("host_pages"), num_arrays.alias("arrays")
    )
    large_hosts = checkpoint_to_storage(host_sizes.where(F.col("arrays") > 1), "hosts")
    blocks = apply_text_udf(
        pages.sparkSession, _parse_pages, BLOCKS_TYPE, F.col("html")
    )
    salt = F.xxhash64("page_id", "url", "html").alias("part")
    parsed_pages = pages.select(
        "page_id", "url", host_key.alias("host"), blocks.alias("blocks"), salt
    )
    if is_small(large_hosts):
        pages_with_sizes = parsed_pages.join(F.broadcast(large_hosts), "host", "left")
    else:
        pages_with_sizes = lookup_join(parsed_pages, large_hosts, ["host"])
    partitions = (
        pages_with_sizes.withColumn("arrays", F.coalesce("arrays", F.lit(1)))
        .withColumn("part", F.pmod("part", "arrays"))
        .repartition("host", "part")
        .groupBy("host", "part")
    )
    candidates = partitions.applyInArrow(_find_repeats, _REPEAT_COUNTS_SCHEMA)
    counts = partitions.cogroup(
        _group_frequent_substrings(candidates, REPEATED_THRESHOLDS[1] / 2)
    ).applyInArrow(_count_repeats, _REPEAT_COUNTS_SCHEMA)
    schema = pages.select("page_id", "url").schema.toDDL()
    return partitions.cogroup(
        _group_frequent_substrings(counts, REPEATED_THRESHOLDS[1])
    ).applyInArrow(
        _strip_boilerplate,
        f"{schema}, text string, repeated_blocks bigint, marked_blocks bigint",
    )


def _group_frequent_substrings(
    repeat_counts: DataFrame, min_fraction: float
) -> GroupedData:
    """Replicate substrings on at least ``min_fraction`` of a host's pages to all its partitions."""
    return (
        repeat_counts.groupBy("host", "host_pages", "arrays", "substring")
        .agg(F.sum("pages").alias("pages"))
        .where(
            F.col("pages")
            >= F.greatest(
                F.lit(REPEATED_THRESHOLDS[0]), min_fraction * F.col("host_pages")
            )
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("arrays") - 1)))
        .select("host", "part", "substring", "pages")
        .groupBy("host", "part")
    )


def _parse_pages(block: TextBlock) -> list[list[Block]]:
    return [split_into_blocks(html.decode(errors="replace")) for html in block.texts]


class _TokenStreams:
    """Concatenated token streams for the pages in one host partition."""

    def __init__(self, pages: pa.Table):
        self.pages = pages
        self.host_pages = pages["host_pages"][0].as_py() or pages.num_rows
        self.blocks = pc.list_flatten(pages["blocks"]).combine_chunks()
        self.page_bounds = counts_to_offsets(
            pc.list_value_length(pages["blocks"]).to_numpy()
        )
        texts = TextBlock(self.blocks.field("text").cast(pa.large_binary()).to_pylist())
        words = texts.words()
        self.block_bounds = counts_to_offsets(words.counts + 2)
        slot_tokens = mix_hash64(self.blocks.field("slot").to_numpy().view(np.uint64))
        self.tokens = np.repeat(slot_tokens, words.counts + 2)
        block_idx, word_idx = expand_group_indices(words.counts)
        self.tokens[self.block_bounds[block_idx] + word_idx + 1] = texts.hashes(words)
        self.page_sizes = np.diff(self.block_bounds[self.page_bounds])
        self.page, self.place = expand_group_indices(self.page_sizes)

    def substrings_at(self, starts: np.ndarray) -> np.ndarray:
        return window_hashes(self.tokens, starts, REPEAT_TOKENS)

    def occurrences(self, substrings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each match and its index in ``substrings``."""
        starts = np.flatnonzero(
            self.place + REPEAT_TOKENS <= self.page_sizes[self.page]
        )
        substring_idx = pd.Index(substrings.to_numpy()).get_indexer(
            self.substrings_at(starts)
        )
        return starts[substring_idx >= 0], substring_idx[substring_idx >= 0]

    def covered_blocks(self, starts: np.ndarray) -> list[bool]:
        """Flag blocks where the substrings at ``starts`` cover at least ``MIN_COVERAGE``."""
        covered_mask = range_coverage_mask(
            starts, starts + REPEAT_TOKENS, len(self.tokens)
        )
        coverage = segment_sums(covered_mask, self.block_bounds) / np.diff(
            self.block_bounds
        )
        return (coverage >= MIN_COVERAGE).tolist()

    def report(self, substrings: np.ndarray, pages: np.ndarray) -> pa.Table:
        host_values = [
            self.pages["host"][0].as_py(),
            self.host_pages,
            self.pages["arrays"][0].as_py(),
        ]
        return _build_repeat_counts_table(
            *(np.full(len(pages), value) for value in host_values), substrings, pages
        )


def _build_repeat_counts_table(*columns: Sequence[int]) -> pa.Table:
    names = ["host", "host_pages", "arrays", "substring", "pages"]
    return pa.table([pa.array(values, pa.int64()) for values in columns], names)


def _find_repeats(pages: pa.Table) -> pa.Table:
    """Find candidate substrings in one partition, using half the host-level frequency threshold.

    A substring is either reported by a partition or is rare in it, so any substring that meets the
    host-level threshold has at least half of its pages reported.
    """
    streams = _TokenStreams(pages)
    starts, page_counts = find_shared_substrings(
        streams.tokens, streams.page, REPEAT_TOKENS
    )
    is_frequent = page_counts >= REPEATED_THRESHOLDS[1] / 2 * pages.num_rows
    return streams.report(
        streams.substrings_at(starts[is_frequent]), page_counts[is_frequent]
    )


def _count_repeats(pages: pa.Table, repeats: pa.Table) -> pa.Table:
    if not pages.num_rows or not repeats.num_rows:
        return _build_repeat_counts_table([], [], [], [], [])
    streams = _TokenStreams(pages)
    starts, substring_idx = streams.occurrences(repeats["substring"])
    page_substring_keys = pd.unique(
        streams.page[starts] * repeats.num_rows + substring_idx
    )
    matched_idx, page_counts = np.unique(
        page_substring_keys % repeats.num_rows, return_counts=True
    )
    return streams.report(repeats["substring"].to_numpy()[matched_idx], page_counts)


def _strip_boilerplate(pages: pa.Table, repeats: pa.Table) -> pa.Table:
    texts, repeated_counts, marked_counts = [], [], []
    if pages.num_rows:
        streams = _TokenStreams(pages)
        starts, substring_idx = streams.occurrences(repeats["substring"])
        page_counts = repeats["pages"].to_numpy()[substring_idx]
        repeated_mask, site_wide_mask = (
            streams.covered_blocks(
                starts[page_counts >= max(min_pages, min_fraction * streams.host_pages)]
            )
            for min_pages, min_fraction in (REPEATED_THRESHOLDS, SITE_WIDE_THRESHOLDS)
        )
        fields = (
            field.to_numpy(zero_copy_only=False) for field in streams.blocks.flatten()
        )
        blocks = list(map(Block, *(field.tolist() for field in fields)))
        for page_slice in (
            slice(*bounds) for bounds in pairwise(streams.page_bounds.tolist())
        ):
            content_blocks = _filter_boilerplate_blocks(
                blocks[page_slice],
                repeated_mask[page_slice],
                site_wide_mask[page_slice],
            )
            article_blocks = _filter_article_blocks(content_blocks)
            texts.append("\n".join(block.text for block in article_blocks))
            repeated_counts.append(
                page_slice.stop - page_slice.start - len(content_blocks)
            )
            marked_counts.append(len(content_blocks) - len(article_blocks))
    return (
        pages.select(["page_id", "url"])
        .append_column("text", pa.array(texts, pa.string()))
        .append_column("repeated_blocks", pa.array(repeated_counts, pa.int64()))
        .append_column("marked_blocks", pa.array(marked_counts, pa.int64()))
    )


def _filter_boilerplate_blocks(
    blocks: Sequence[Block],
    repeated_mask: Sequence[bool],
    site_wide_mask: Sequence[bool],
) -> list[Block]:
    """Drop site-wide blocks, and repeated blocks outside the article body.

    A duplicate page keeps all of its ``<article>`` blocks, even site-wide ones.
    """
    non_site_wide = [
        block for block, is_site_wide in zip(blocks, site_wide_mask) if not is_site_wide
    ]
    article_chars = _count_prose_chars(
        [block for block in blocks if block.in_article]
    ).total()
    original_chars = _count_prose_chars(
        [block for block in non_site_wide if block.in_article]
    ).total()
    is_duplicate = original_chars < ORIGINAL_SHARE * article_chars
    body_slots = set() if article_chars else _find_body_slots(non_site_wide)
    return [
        block
        for block, is_repeated, is_site_wide in zip(
            blocks, repeated_mask, site_wide_mask
        )
        if not is_repeated
        or (block.in_article and (is_duplicate or not is_site_wide))
        or (block.slot in body_slots and not is_site_wide)
    ]


def _find_body_slots(blocks: Sequence[Block]) -> set[int]:
    """Infer the article body's slots for a page with no prose inside an ``<article>`` element.

    Uses the slot with the most prose and the container it shares with the headline.
    """
    chars_by_slot = _count_prose_chars(blocks, "slot")
    if not chars_by_slot:
        return set()
    body_slot = max(chars_by_slot, key=chars_by_slot.get)
    depth = min(block.nearness for block in blocks if block.slot == body_slot)
    has_container = depth > min(block.nearness for block in blocks)
    return {
        body_slot,
        *(
            b.slot
            for b in blocks
            if b.nearness >= depth and (has_container or b.heading)
        ),
    }


def _filter_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Drop boilerplate elements, link lists and blocks outside the article container."""
    blocks = [block for block in blocks if not block.furniture]
    if any(block.in_article and not block.link for block in blocks):
        article_start = next(i for i, block in enumerate(blocks) if block.in_article)
        title = [block for block in blocks[:article_start][-1:] if block.heading]
        blocks = title + [block for block in blocks if block.in_article]
    else:
        blocks = [block for block in blocks if block.heading or not block.link]
    chars_by_depth = _count_prose_chars(blocks, "nearness")
    cumulative_chars = 0
    for depth in sorted(chars_by_depth, reverse=True):
        if (
            cumulative_chars := cumulative_chars + chars_by_depth[depth]
        ) >= ARTICLE_SHARE * chars_by_depth.total():
            slots = {block.slot for block in blocks if block.nearness >= depth}
            return [block for block in blocks if block.slot in slots]
    return blocks


def _count_prose_chars(blocks: Sequence[Block], group_by: str = "slot") -> Counter:
    """Count prose characters, grouped by the ``Block`` field named by ``group_by``."""
    char_counts: Counter = Counter()
    for block in blocks:
        if not (block.furniture or block.heading or block.link):
            char_counts[getattr(block, group_by)] += len(block.text)
    return char_counts
