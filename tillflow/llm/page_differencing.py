"""Extract the main text of web pages by removing boilerplate shared with adjacent pages.

Pages that are adjacent in a host's URL order nearly always use the same template. Their lines are
aligned by longest common subsequence (LCS), and the aligned lines are removed. Markup heuristics
handle two cases that a diff cannot: adverts and comments that vary between pages, and paragraphs
that two articles happen to share.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from tillflow.llm.batches import limit_arrow_batch_size
from tillflow.llm.expressions import coalesce_empty
from tillflow.llm.html_lines import Line, extract_visible_lines
from tillflow.llm.ordering import partition_into_ordered_blocks
from tillflow.llm.urls import extract_host, extract_path

# HTML elements that contain an article's body text.
_PROSE_TAGS = set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_PAGES_PER_BATCH = 500


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and the ``template_lines`` count for each input row.

    Each page is compared with the previous and next page by path, if they share its host. Null or
    empty HTML gives empty text. Only markup heuristics apply if a page has no host, is the only
    page on its host or is adjacent only to duplicates of itself. Duplicate rows each get a result;
    other columns are ignored. Pages are range-partitioned by URL, so a large host is spread over
    many tasks, and each task keeps a sliding window of three parsed pages.
    """
    limit_arrow_batch_size(pages.sparkSession)
    sort_key = struct(
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        xxhash64("page_id", "url").alias("tie"),
    )
    sorted_pages = (
        partition_into_ordered_blocks(
            pages.select("page_id", "url", coalesce_empty("html").alias("html")),
            sort_key,
        )
        .sortWithinPartitions("block", "side", "key")
        .select("side", "key.host", "row.*")
    )
    schema = StructType([*pages.select("page_id", "url").schema])
    return sorted_pages.mapInArrow(
        _diff_adjacent_pages, schema.add("text", "string").add("template_lines", "long")
    )


def extract_page_text(
    lines: Sequence[Line], neighbours: Sequence[Sequence[Line]]
) -> tuple[str, int]:
    """Return a page's main text and the number of shared template lines removed."""
    template_indices = _find_template_lines(lines, neighbours)
    content_lines = [
        line
        for i, line in enumerate(lines)
        if i not in template_indices and not line.is_furniture
    ]
    article_lines = [line for line in content_lines if line.in_article]
    main_lines = article_lines or [line for line in content_lines if not line.is_links]
    return " ".join(line.text for line in main_lines), len(template_indices)


def longest_common_subsequence(first: Sequence[str], second: Sequence[str]) -> set[int]:
    """Return the indices in ``first`` of a longest common subsequence with ``second``.

    Runs the bit-parallel algorithm (Hyyrö, 2004) over the lines found in both inputs, with each
    dynamic programming row encoded as one integer. Rows are checkpointed at intervals; the rest
    are recomputed during backtracking.
    """
    common_lines = set(first) & set(second)
    first_indices = [i for i, line in enumerate(first) if line in common_lines]
    second_lines = [line for line in second if line in common_lines]
    occurrences: dict[str, list[int]] = {}
    for bit, i in enumerate(first_indices):
        occurrences.setdefault(first[i], []).append(bit)
    repeat_masks = {
        line: sum(1 << b for b in bits)
        for line, bits in occurrences.items()
        if bits[1:]
    }
    full_mask = (1 << len(first_indices)) - 1

    def compute_rows(row: int, lines: list[str]) -> list[int]:
        rows = [row]
        for line in lines:
            matches = row & (repeat_masks.get(line) or 1 << occurrences[line][0])
            rows.append(row := ((row + matches) | (row - matches)) & full_mask)
        return rows

    stride = int(len(second_lines) ** 0.5) + 32
    chunks = [
        second_lines[start : start + stride]
        for start in range(0, len(second_lines), stride)
    ]
    checkpoints = [full_mask]
    for chunk in chunks[:-1]:
        checkpoints.append(compute_rows(checkpoints[-1], chunk)[-1])

    # A zero bit marks a position where the LCS length increases.
    aligned, remaining_mask = set(), full_mask
    for row, chunk in reversed(list(zip(checkpoints, chunks, strict=False))):
        rows = compute_rows(row, chunk)
        for i in range(len(chunk), 0, -1):
            bit = (~rows[i] & remaining_mask).bit_length() - 1
            if bit >= 0 and rows[i - 1] >> bit & 1:
                aligned.add(first_indices[bit])
                remaining_mask = (1 << bit) - 1
    return aligned


def _find_template_lines(
    lines: Sequence[Line], neighbours: Sequence[Sequence[Line]]
) -> set[int]:
    """Return the indices of lines that align with an adjacent page and are not article text."""
    texts = [line.text for line in lines]
    content = {
        i for i, line in enumerate(lines) if not line.is_furniture and not line.is_links
    }
    shared: set[int] = set()
    for neighbour in neighbours:
        aligned = longest_common_subsequence(texts, [line.text for line in neighbour])
        is_duplicate = content <= aligned | shared
        if not is_duplicate:
            shared |= aligned

    unique_prose = [i for i in sorted(content - shared) if lines[i].tag in _PROSE_TAGS]
    last_by_parent = {lines[i].parent: i for i in unique_prose}
    first_by_parent = {lines[i].parent: i for i in reversed(unique_prose)}

    def is_article_text(i: int) -> bool:
        line = lines[i]
        within_unique_prose = (
            first_by_parent.get(line.parent, i) < i < last_by_parent.get(line.parent, i)
        )
        return (
            line.tag in _PROSE_TAGS
            and i in content
            and (line.in_article or within_unique_prose)
        )

    return {i for i in shared if not is_article_text(i)}


def _diff_adjacent_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Diff a block's pages in URL order with a sliding window; boundary rows are context only."""
    window: list[tuple[dict, list[Line]]] = []
    for batch in batches:
        fields = [batch.schema.field("page_id"), batch.schema.field("url")]
        schema = pa.schema(
            [*fields, ("text", pa.string()), ("template_lines", pa.int64())]
        )
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            results = []
            for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist():
                window = [*window[-2:], (row, extract_visible_lines(row["html"]))]
                if len(window) == 3 and window[1][0]["side"] == 0:
                    (page, lines), host = window[1], window[1][0]["host"]
                    neighbours = [
                        other_lines
                        for other, other_lines in window[::2]
                        if host and other["host"] == host
                    ]
                    text, num_removed = extract_page_text(lines, neighbours)
                    results.append(
                        {**page, "text": text, "template_lines": num_removed}
                    )
            yield pa.RecordBatch.from_pylist(results, schema)
