"""Extract raw strings from a column of HTML pages, much as ``from_json`` does for JSON.

Spark cannot parse HTML that is not well-formed XML, so this step runs in Python. It is site-agnostic:
a *layout*, built from the field functions below, specifies which elements to select and what to extract
from them. All casting and validation is left to Spark expressions on the result.

Extraction is vectorized: each field is read for a whole batch of pages, using arrays of element indices.

Unclosed elements enclose everything that follows, so thousands of them can share the same descendants.
To keep the output proportional to the page size, shared content is never copied per element: text is
returned as *excerpts*, offsets into a single text buffer per page; ``as_excerpt`` stores other strings
the same way; and ``descendant_range`` lets elements index into a list that is stored once per page.
"""

import html
import logging
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from matchlake.functions.text import WHITE_SPACE

PAGE_TEXT = "page_text"

_MAX_BATCH_BYTES = 2 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_MOST_BATCH_BYTES = 8 << 20
_EXCERPT = StructType(
    [StructField(name, IntegerType()) for name in ("start", "length")]
)
_INDEX_RANGE = StructType(
    [StructField(name, IntegerType()) for name in ("before", "count")]
)
# Each page is wrapped in a root element. Roots are identified by offset, so a page may contain these tags itself.
_PAGE_START = b"<whole-page>"
_PAGE_END = b"</whole-page>"
# HTML elements that have no end tag.
_VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

_PLAIN_TAG = re.compile(
    r"""<(?!(?i:script|style)[\s/>])(/?)([A-Za-z][^\s/>]*+)(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])))*+>"""
)
_ANY_MARKUP = re.compile(
    rb"""<(?: (script|style)[\s/>].*?(?:</\1\s*>|\Z)
            | /?[a-z](?:[^>=]|=\s*(?:"[^"]*"?|'[^']*'?)?)*+>?
            | !--.*?(?:-->|\Z)
            | [!?][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]+|/>)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)


log = logging.getLogger(__name__)


class Tag(NamedTuple):
    """A selector for elements that meet every given condition. ``after`` matches the previous sibling."""

    name: str | None = None
    classes: str = ""
    id_suffix: str | None = None
    inside: "Tag | None" = None
    after: "Tag | None" = None


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return text


def _slice_strings(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return slices of UTF-8 data as a string array. The slices must be ascending and disjoint."""
    offsets = np.column_stack([starts, stops]).astype(np.int32).ravel()
    with_gaps = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _concat_groups(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), "")


def _int_pair_array(
    dtype: StructType,
    first: np.ndarray,
    second: np.ndarray,
    mask: pa.Array | None = None,
) -> pa.Array:
    return pa.StructArray.from_arrays(
        np.array([first, second], np.int32), dtype.names, mask=mask
    )


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a list array that holds the given ranges."""
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], stops - starts
    )


def _locate_tags(data: bytes, page_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each tag, comment and script.

    Nearly all markup runs from one angle bracket to the next. Only the remaining cases are scanned individually.
    """
    chars = np.frombuffer(data, np.uint8)
    brackets = np.flatnonzero((chars == ord("<")) | (chars == ord(">")))
    is_opening = chars[brackets] == ord("<")
    starts = brackets[is_opening]
    stops = (brackets + ~is_opening)[1:][is_opening[:-1]]
    candidates = _slice_strings(data, starts, stops).dictionary_encode()
    valid = np.array(
        [bool(_PLAIN_TAG.fullmatch(tag)) for tag in candidates.dictionary.to_pylist()]
    )[candidates.indices]
    ambiguous, scan_pos = np.flatnonzero(~valid), 0
    for tag, limit in zip(
        ambiguous, page_stops[np.searchsorted(page_stops, starts[ambiguous])]
    ):
        if starts[tag] >= scan_pos and (
            markup := _ANY_MARKUP.match(data, starts[tag], limit)
        ):
            valid[tag], stops[tag], scan_pos = True, markup.end(), markup.end()
    valid[1:] &= starts[1:] >= np.maximum.accumulate(stops)[:-1]
    return starts[valid], stops[valid]


def _read_tag(markup: str) -> tuple[str, int, dict[str, str]]:
    """Parse a tag into its name, nesting depth delta and attributes. Comments and scripts get an empty name."""
    tag = _PLAIN_TAG.fullmatch(markup)
    if not tag:
        return "", 0, {}
    name = tag[2].lower()
    if tag[1]:
        return name, -1, {}
    matches = reversed(_ATTRIBUTE.findall(markup, tag.end(2)))
    attributes = {
        key.lower(): _unescape(double or single or unquoted)
        for key, double, single, unquoted in matches
    }
    return name, int(name not in _VOID_ELEMENTS and "/>" not in attributes), attributes


def _build_parent_lookup(ends: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from each tag to its parent: the last preceding element opened at the enclosing depth."""
    size = len(ends)
    opens = ends > np.arange(size)
    depth = np.cumsum(opens - np.bincount(ends[opens], minlength=size))
    by_depth = np.sort(depth[opens] * size + np.flatnonzero(opens))
    return (
        lambda tags: by_depth[
            np.searchsorted(by_depth, depth[tags - 1] * size + tags) - 1
        ]
        % size
    )


def _match_end_tags(
    names: np.ndarray, depth_deltas: np.ndarray, page_ids: np.ndarray
) -> np.ndarray:
    """Find each start tag's end tag by name and nesting depth. An unclosed element ends with its parent."""
    by_name = np.array(pc.sort_indices(names * (depth_deltas != 0)))
    depth = np.empty(len(names), int)
    depth[by_name] = np.cumsum(depth_deltas[by_name]) + (depth_deltas[by_name] < 0)
    by_depth = by_name[pc.sort_indices(depth[by_name])]
    pair_starts = np.flatnonzero(np.diff(depth_deltas[by_depth]) == -2)
    start = by_depth[pair_starts]
    end = by_depth[pair_starts + 1]
    paired = (
        (names[start] == names[end])
        & (depth[start] == depth[end])
        & (page_ids[start] == page_ids[end])
    )
    ends = np.arange(len(names))
    ends[start[paired]] = end[paired]
    unclosed = np.flatnonzero((depth_deltas > 0) & (ends == np.arange(len(names))))
    if len(unclosed):
        ends[unclosed] = np.maximum(
            ends[_build_parent_lookup(ends)(unclosed)], unclosed
        )
    return ends


class _TagIndex:
    """The tags of a batch of pages in document order. An element is identified by the index of its start tag."""

    def __init__(self, pages: pa.Array):
        raw = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
        wrapped = [
            _PAGE_START + page.decode(errors="replace").encode() + _PAGE_END
            for page in raw
        ]
        data = b"".join(wrapped)
        bounds = np.cumsum([0, *map(len, wrapped)])
        starts, stops = _locate_tags(data, bounds[1:] - len(_PAGE_END))
        self.roots = np.searchsorted(starts, bounds[:-1])

        text_after = _slice_strings(data, stops, np.append(starts[1:], len(data)))
        escaped = pc.match_substring(text_after, "&")
        decoded = pa.array(
            map(_unescape, text_after.filter(escaped).to_pylist()), pa.string()
        )
        self._text_after = pc.replace_with_mask(text_after, escaped, decoded)
        self.bytes_before = np.append(0, np.cumsum(pc.binary_length(self._text_after)))
        # Each page's text with entities decoded. ``as_excerpt`` appends its strings as they are read.
        self.texts = _concat_groups(
            self._text_after, np.append(self.roots, len(starts))
        )

        # Most tags are exact duplicates, so dictionary-encode them and parse each distinct tag only once.
        tags = _slice_strings(data, starts, stops).dictionary_encode()
        self.spelling = tags.indices.to_numpy().astype(int)
        names, deltas, self.attributes = zip(
            *map(_read_tag, tags.dictionary.to_pylist())
        )
        self.names = pa.array(names, pa.string())
        self.classes = pa.array(
            [attrs.get("class", "").split() for attrs in self.attributes],
            pa.list_(pa.string()),
        )

        deltas = np.array(deltas, np.int8)[self.spelling]
        name_ids = self.names.dictionary_encode().indices.to_numpy()[self.spelling] + 1
        name_ids[self.roots] = name_ids[self.roots - 1] = len(names) + 1
        self.ends = _match_end_tags(
            name_ids,
            deltas,
            np.repeat(self.roots, np.diff(self.roots, append=len(starts))),
        )
        self.elements = np.flatnonzero(
            (deltas >= 0) & np.array(names, bool)[self.spelling]
        )
        self.element_spelling = self.spelling[self.elements]
        self._found: dict[Tag, np.ndarray] = {}

    @cached_property
    def enclosing(self) -> Callable[[np.ndarray], np.ndarray]:
        return _build_parent_lookup(self.ends)

    @cached_property
    def stripped(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-tag offsets where the following text starts and the preceding text stops, excluding whitespace."""
        starts = self.bytes_before[:-1]
        stops = self.bytes_before[1:]
        trimmed = (
            trim(self._text_after, WHITE_SPACE)
            for trim in (pc.utf8_ltrim, pc.utf8_rtrim)
        )
        ltrim_len, rtrim_len = (
            pc.binary_length(strings).to_numpy() for strings in trimmed
        )
        left = np.where(ltrim_len, stops - ltrim_len, stops[-1])
        right = np.where(rtrim_len, starts + rtrim_len, 0)
        return np.minimum.accumulate(left[::-1])[::-1], np.append(
            0, np.maximum.accumulate(right)
        )

    def page_of(self, elements: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.roots, elements, "right") - 1

    def find(self, tag: Tag) -> np.ndarray:
        """Return all matching elements in document order. Results are cached because many fields share a selector."""
        if tag not in self._found:
            self._found[tag] = self._search(tag)
        return self._found[tag]

    def _search(self, tag: Tag) -> np.ndarray:
        mask = (
            np.array(pc.equal(self.names, tag.name))
            if tag.name
            else np.ones(len(self.names), bool)
        )
        for name in tag.classes.split():
            tags_with_class = pc.list_parent_indices(self.classes).filter(
                pc.equal(self.classes.flatten(), name)
            )
            mask &= np.bincount(tags_with_class, minlength=len(mask)) > 0
        if tag.id_suffix:
            mask &= [
                attrs.get("id", "").endswith(tag.id_suffix) for attrs in self.attributes
            ]
        matches = self.elements[mask.take(self.element_spelling)]
        if tag.inside:
            ancestors = self.find(tag.inside)
            max_ends = np.concatenate(
                [[-1], np.maximum.accumulate(self.ends[ancestors])]
            )
            matches = matches[max_ends[np.searchsorted(ancestors, matches)] > matches]
        if tag.after:
            prev = self.find(tag.after)
            next_element = np.searchsorted(self.elements, self.ends[prev], "right")
            following = np.append(self.elements, len(self.ends))[next_element]
            matches = matches[
                np.isin(
                    matches,
                    following[following < self.ends[self.enclosing(prev)]],
                    kind="table",
                )
            ]
        return matches

    def within(
        self, elements: np.ndarray, tag: Tag
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matching elements, and the start and stop of each given element's descendants among them."""
        hits = self.find(tag)
        return (
            hits,
            np.searchsorted(hits, elements, "right"),
            np.searchsorted(hits, self.ends[elements], "right"),
        )


class Field(NamedTuple):
    """A value to extract from an element: its Spark type and a vectorized function that reads it."""

    type: DataType
    read: Callable[[_TagIndex, np.ndarray], pa.Array]

    def read_once(self, pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        """Read each distinct element once. Duplicates occur because unclosed elements nest and share descendants."""
        if (np.diff(elements) > 0).all():
            return self.read(pages, elements)
        distinct, inverse = np.unique(elements, return_inverse=True)
        return self.read(pages, distinct).take(inverse)


def text(strip: bool = True) -> Field:
    """Extract all text inside the element as an excerpt."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        starts, stops = pages.stripped if strip else (pages.bytes_before,) * 2
        lengths = np.maximum(stops[pages.ends[elements]] - starts[elements], 0)
        relative_starts = (
            starts[elements] - pages.bytes_before[pages.roots[pages.page_of(elements)]]
        )
        return _int_pair_array(_EXCERPT, np.where(lengths, relative_starts, 0), lengths)

    return Field(_EXCERPT, read)


def as_excerpt(field: Field) -> Field:
    """Convert a string field to an excerpt, preserving nulls. Intended for descendants of repeated elements."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        strings = field.read(pages, elements)
        page_ids = pages.page_of(elements)
        lengths = pc.binary_length(strings).fill_null(0).to_numpy()
        byte_starts = np.cumsum(lengths) - lengths
        offsets = np.searchsorted(page_ids, np.arange(len(pages.roots) + 1))
        starts = (
            pc.binary_length(pages.texts).to_numpy()[page_ids]
            + byte_starts
            - byte_starts[offsets[page_ids]]
        )
        pages.texts = pc.binary_join_element_wise(
            pages.texts, _concat_groups(strings.fill_null(""), offsets), ""
        )
        return _int_pair_array(_EXCERPT, starts, lengths, strings.is_null())

    return Field(_EXCERPT, read)


def attribute(name: str) -> Field:
    """Extract an attribute of the element, or null if it is missing."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        return pa.array(
            [
                pages.attributes[tag].get(name)
                for tag in pages.spelling[elements].tolist()
            ],
            pa.string(),
        )

    return Field(StringType(), read)


def first_class() -> Field:
    """Extract the element's first CSS class, or null if it has none."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        first_classes = pc.list_slice(
            pages.classes, 0, 1, return_fixed_size_list=True
        ).values
        return first_classes.take(pages.spelling[elements])

    return Field(StringType(), read)


def parent(field: Field) -> Field:
    """Extract a field from the parent element."""
    return Field(
        field.type,
        lambda pages, elements: field.read_once(pages, pages.enclosing(elements)),
    )


def has_descendant(tag: Tag) -> Field:
    """Check whether any descendant matches ``tag``."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        _, starts, stops = pages.within(elements, tag)
        return pa.array(starts < stops)

    return Field(BooleanType(), read)


def first(tag: Tag, field: Field, skip: int = 0) -> Field:
    """Extract a field from the first matching descendant after ``skip`` matches, or null if there is none."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        matches, starts, stops = pages.within(elements, tag)
        found = starts + skip < stops
        return field.read_once(pages, matches[starts[found] + skip]).take(
            pa.array(np.cumsum(found) - 1, mask=~found)
        )

    return Field(field.type, read)


def each(tag: Tag, field: Field, most: int | None = None) -> Field:
    """Extract a field from every matching descendant in document order, limited to ``most`` matches if given."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        matches, starts, stops = pages.within(elements, tag)
        offsets, indices = _ranges(
            starts, stops if most is None else np.minimum(stops, starts + most)
        )
        return pa.ListArray.from_arrays(
            offsets, field.read_once(pages, matches[indices])
        )

    return Field(ArrayType(field.type), read)


def descendant_range(tag: Tag) -> Field:
    """Locate the element's descendants among the page's matches, as an offset (``before``) and a ``count``."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        matches, starts, stops = pages.within(elements, tag)
        relative_starts = starts - np.searchsorted(
            matches, pages.roots[pages.page_of(elements)], "right"
        )
        return _int_pair_array(_INDEX_RANGE, relative_starts, stops - starts)

    return Field(_INDEX_RANGE, read)


def by_class(field: Field) -> Field:
    """Extract one struct per CSS class of the element, with the class as ``name`` and the field as ``value``."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        classes = pages.classes.take(pages.spelling[elements])
        pairs = [
            classes.flatten(),
            field.read(pages, elements).take(pc.list_parent_indices(classes)),
        ]
        return pa.ListArray.from_arrays(
            classes.offsets, pa.StructArray.from_arrays(pairs, ["name", "value"])
        )

    return Field(
        ArrayType(
            StructType(
                [StructField("name", StringType()), StructField("value", field.type)]
            )
        ),
        read,
    )


def record(**fields: Field) -> Field:
    """Combine several fields of the same element into a struct."""

    def read(pages: _TagIndex, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [field.read(pages, elements) for field in fields.values()], list(fields)
        )

    return Field(
        StructType([StructField(name, field.type) for name, field in fields.items()]),
        read,
    )


def _read(layout: Field, pages: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each page's extracted fields and text. On error, bisect the batch to isolate the failing pages."""
    try:
        parsed = _TagIndex(pages)
        return layout.read(parsed, parsed.roots), parsed.texts.cast(pa.binary())
    except (ArithmeticError, LookupError, ValueError, pa.ArrowCapacityError):
        if len(pages) > 1:
            halves = _read(layout, pages[: len(pages) // 2]), _read(
                layout, pages[len(pages) // 2 :]
            )
            return tuple(map(pa.concat_arrays, zip(*halves)))
        if pages.null_count:
            raise
        log.exception("a page could not be read")
        return _read(layout, pa.nulls(1, pa.string()))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to limit worker memory.

    Spark's default suits short rows. With HTML pages, each worker would hold tens of megabytes several times over.
    Spark reads the limit from the session when a query runs, so it has to stay set.
    """
    amount, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(_BATCH_LIMIT).strip().lower()
    ).groups()
    if int(amount) * 1024 ** "bkmgtp".index(unit) > _MOST_BATCH_BYTES:
        spark.conf.set(_BATCH_LIMIT, str(_MOST_BATCH_BYTES))


def from_html(
    pages: DataFrame, layout: Field, source: str = "html", target: str = "page"
) -> DataFrame:
    """Parse the ``source`` column and replace it with ``target`` (the fields in ``layout``) and ``page_text``.

    Null pages and pages that fail to parse are treated as empty. Spark can neither prune columns nor
    push filters down through this step, so select and filter before it.

    This caps the session's ``spark.sql.execution.arrow.maxBytesPerBatch`` at 8 MB. Larger pages are still read in full.
    """
    _limit_arrow_batch_size(pages.sparkSession)
    passthrough_fields = [field for field in pages.schema if field.name != source]
    schema = StructType(
        [
            *passthrough_fields,
            StructField(target, layout.type),
            StructField(PAGE_TEXT, BinaryType()),
        ]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch[source]).fill_null(0))
                // _MAX_BATCH_BYTES
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
            ):
                rows = batch[start:stop]
                yield pa.record_batch(
                    [*rows.drop_columns(source).columns, *_read(layout, rows[source])],
                    schema.names,
                )

    return pages.mapInArrow(parse_batches, schema)


def spelled(page_text: Column, excerpt: Column) -> Column:
    """Resolve an excerpt to its string.

    Spark copies a binary column on each use, so bind ``page_text`` with ``let`` when using it in a lambda.
    """
    return F.substring(page_text, excerpt["start"] + 1, excerpt["length"]).cast(
        "string"
    )


def take_range(items: Column, index_range: Column) -> Column:
    """Select a ``descendant_range`` from a page's ``each`` list. Unlike ``slice``, this accesses no other items."""
    return F.transform(
        F.array_repeat(index_range["before"], index_range["count"]),
        lambda offset, i: items[offset + i],
    )
