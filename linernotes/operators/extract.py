"""Parse an HTML column into raw string columns, in one Arrow pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linernotes.functions import markup
from linernotes.functions.markup import (
    TAG,
    TEXT,
    Reader,
    attribute,
    each,
    fields,
    first,
    has,
)
from linernotes.functions.text import PARAGRAPH_BREAK, WHITE_SPACE, clean_paragraph
from linernotes.schemas import REVIEW_PAGES
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile

# Serialise the markup module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

BYTES_PER_BATCH = 1 << 19
"""Bytes of HTML that a task parses before it yields an output batch."""

BYTES_PER_PADDING_ROW = 256
"""Bytes of HTML per padding row. Spark's default Arrow batch of 10,000 rows then holds about 2.5 MB."""


def _add_padding_rows(pages: DataFrame) -> DataFrame:
    """Flag each row as ``_is_page`` and follow it with null padding rows in proportion to its HTML size.

    Spark would otherwise put thousands of pages into one batch, and a Python worker holds several batches. Padding
    limits the batch size for this step only, whereas lowering the configured limit would affect the whole session.
    """
    page = struct("*", lit(True).alias("_is_page"))
    padding = expr(
        f"array_repeat(NULL, int(coalesce(octet_length(html), 0) DIV {BYTES_PER_PADDING_ROW}))"
    )
    return pages.select(inline(concat(array(page), padding)))


def _piece_reader(
    layout: Reader,
    filter_columns: Sequence[str],
    batch_filter: Callable[[pa.RecordBatch], pa.RecordBatch] | None,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]]:
    """Return a function that splits ``_add_padding_rows`` batches into chunks and yields each with its parsed values.

    The value is null for padding rows and for rows dropped by ``batch_filter``.
    A batch's HTML is never copied in full; only one page and one chunk's results are Python objects at a time.
    """
    arrow_type = to_arrow_type(layout.type)
    page_reader = markup.page_reader

    def parse_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        parse_page = page_reader(layout)
        for batch in filter(len, batches):
            page_indices = pc.indices_nonzero(batch["_is_page"])
            if batch_filter and len(page_indices):
                page_indices = batch_filter(
                    batch.select(filter_columns)
                    .take(page_indices)
                    .append_column("_place", page_indices)
                )["_place"]
            selected_indices = set(page_indices.to_pylist())
            html = batch["html"]
            parsed, chunk_bytes = [], 0
            for index in range(len(batch)):
                if index in selected_indices:
                    encoded = html[index].as_buffer() or b""
                    chunk_bytes += len(encoded)
                    # Decode here, so that a page with invalid UTF-8 cannot fail the job.
                    parsed.append(parse_page(str(encoded, "utf-8", "replace")))
                else:
                    parsed.append(None)
                if chunk_bytes >= BYTES_PER_BATCH or index + 1 == len(batch):
                    yield batch.slice(index + 1 - len(parsed), len(parsed)), pa.array(
                        parsed, arrow_type
                    )
                    parsed, chunk_bytes = [], 0

    return parse_chunks


def scan_html(
    pages: DataFrame,
    keep: Sequence[str],
    batch_filter: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    **readers: Reader,
) -> DataFrame:
    """Apply each reader to the ``html`` column, returning the ``keep`` columns plus one column per reader.

    Each page is tokenised once regardless of the number of readers. ``pages`` may be a streaming DataFrame.
    ``batch_filter`` drops rows before parsing that the caller would discard anyway. It does not receive ``html``.
    """
    keep = list(keep)
    layout = fields(**readers)
    output_columns = [*keep, *readers]
    parse_chunks = _piece_reader(
        layout, [name for name in keep if name != "html"], batch_filter
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parsed in parse_chunks(batches):
            yield pa.record_batch(
                [*chunk.select(keep).columns, *parsed.flatten()], names=output_columns
            ).filter(parsed.is_valid())

    projected = pages.select(*dict.fromkeys([*keep, "html"]))
    schema = StructType(
        [*(projected.schema[name] for name in keep), *layout.type.fields]
    )
    return _add_padding_rows(projected).mapInArrow(scan, schema)


def annotate_html(
    pages: DataFrame,
    filter_columns: Sequence[str],
    batch_filter: Callable[[pa.RecordBatch], pa.RecordBatch],
    **readers: Reader,
) -> DataFrame:
    """Like ``scan_html``, for callers that keep ``html``. Rows stay in the JVM and Python returns only parsed values.

    ``batch_filter`` receives only the ``filter_columns``.
    """
    layout = fields(**readers)
    parse_chunks = _piece_reader(layout, filter_columns, batch_filter)
    extra_columns = ["_is_page", *filter_columns]

    def scan(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for _, parsed in parse_chunks(
            pa.record_batch(list(columns), names=["html", *extra_columns])
            for columns in batches
        ):
            yield parsed

    # Mark the UDF nondeterministic so the optimiser does not evaluate it for both the filter and the projection.
    parsed = arrow_udf(scan, layout.type).asNondeterministic()(
        col("html").cast("binary"), *extra_columns
    )
    return (
        _add_padding_rows(pages)
        .withColumn("_found", parsed)
        .where("_found IS NOT NULL")
        .select(*pages.columns, "_found.*")
    )


def extract_content(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Trim each review fetch's HTML to its content element, and add an ``is_complete`` flag.

    An incomplete fetch keeps its full HTML, so that it can be inspected in quarantine.
    """
    selectors = profile.selectors
    scanned = scan_html(
        fetches,
        [name for name in fetches.columns if name != "html"],
        html=markup.source_or_page(selectors.content, selectors.fully_loaded),
        has_content=has(selectors.content),
        is_loaded=has(selectors.fully_loaded),
    )
    return scanned.selectExpr(
        *fetches.columns, "has_content AND is_loaded AS is_complete"
    )


def flag_complete(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return ``url``, fetch time and ``is_complete`` for each review fetch, for callers that do not need the HTML."""
    selectors = profile.selectors
    scanned = scan_html(
        fetches,
        REVIEW_PAGES.key,
        has_content=has(selectors.content),
        is_loaded=has(selectors.fully_loaded),
    )
    return scanned.selectExpr(
        *REVIEW_PAGES.key, "has_content AND is_loaded AS is_complete"
    )


def extract_class_selectors(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one ``selector`` (``tag.class``) per element and class name in the content of each distinct fetch.

    Every fetch with content also gets one null selector, so that the fetches themselves can be counted.
    """
    key = list(REVIEW_PAGES.key)
    elements = first(
        profile.selectors.content,
        each("*", fields(tag=TAG, classes=attribute("class"))),
    )
    scanned = (
        scan_html(fetches, key, elements=elements)
        .where("elements IS NOT NULL")
        .dropDuplicates(key)
    )
    class_names = array_except(split("classes", WHITE_SPACE), array(lit("")))
    return (
        scanned.selectExpr(
            *key,
            "inline(array_append(elements, struct(string(NULL) AS tag, 'any' AS classes)))",
        )
        .select(*key, "tag", explode(class_names).alias("word"))
        .selectExpr(*key, "tag || '.' || word AS selector")
    )


@dataclass(frozen=True)
class ArticleLayout:
    """Selectors for the links and body text of a page from any site."""

    link_container: str = "nav"
    link: str = "a"
    body_container: str = "article"
    paragraph: str = "p"
    body_end: str = "hr"


def extract_articles(
    pages: DataFrame, keep: Sequence[str], layout: ArticleLayout = ArticleLayout()
) -> DataFrame:
    """Extract ``urls``, ``paragraph_count`` and a cleaned ``body`` (null if its container is missing) per page."""
    scanned = scan_html(
        pages,
        keep,
        links=first(layout.link_container, each(layout.link, attribute("href"))),
        paragraphs=first(
            layout.body_container, each(layout.paragraph, TEXT, before=layout.body_end)
        ),
    )
    return scanned.select(
        *keep,
        expr("coalesce(array_compact(links), array()) AS urls"),
        expr("coalesce(array_size(paragraphs), 0) AS paragraph_count"),
        array_join(transform("paragraphs", clean_paragraph), PARAGRAPH_BREAK).alias(
            "body"
        ),
    )
