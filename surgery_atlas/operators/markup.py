"""Extract elements from a column of potentially malformed HTML.

This is the only extraction step that runs outside the JVM, because Spark's XML functions reject
such pages. It uses vectorized operations on Arrow batches to find elements and return their text.
All cleaning and type conversion happens in Spark.

Parsing is lenient. Names are case-insensitive and void tags are self-closing. An end tag closes
all elements up to the nearest matching open tag, and is ignored if there is none. Other elements
stay open until the end of the page. Entities are decoded. Comments, scripts, styles and tags
truncated by the end of the page produce no text or elements.
"""

from __future__ import annotations

import functools
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from surgery_atlas.session import set_default_batch_bytes

# HTML void elements.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    rb"""<(?: !--.*?(?:--\s*>|\Z)
            | (?:(script|style)(?=[\s/>])|[a-z]) (?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+
              (?(1).*?(?:</\1\s*>|\Z)|>?)
            | [^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_FOLLOWS_BRACKET = np.array(
    [bytes([code]).isalpha() or code in b"/!?" for code in range(256)]
)
_WELL_QUOTED = r"""^<(?:[^"']|=\s*"[^"]*"|=\s*'[^']*')*>$"""
_RAW_TEXT_START = r"(?i)^<(?:!--|(?:script|style)[\s/>])"
_TAG = r"(?s)^<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*)"
_ATTRIBUTE = re.compile(
    r"""(?a)([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
# Parsing uses many times the input size in memory. A page over this limit gets its own slice.
_MAX_SLICE_BYTES = 2 << 20
_ABSENT = -1


class Selector(NamedTuple):
    """A tag name with attribute patterns and an optional pattern for its only text node."""

    tag: str
    attributes: tuple[tuple[str, re.Pattern], ...] = ()
    only_text: str | None = None


def element(
    tag: str,
    *,
    css_class: str | None = None,
    id_pattern: str | None = None,
    only_text: str | None = None,
    **exact_attrs: str,
) -> Selector:
    """Build a selector. Extra keywords match attributes exactly, e.g. ``aria_label="Reply"``."""
    patterns = [
        (name.replace("_", "-"), rf"\A{re.escape(text)}\Z")
        for name, text in exact_attrs.items()
    ]
    if css_class is not None:
        patterns.append(("class", rf"(?<!\S){re.escape(css_class)}(?!\S)"))
    if id_pattern is not None:
        patterns.append(("id", id_pattern))
    return Selector(
        tag.lower(), tuple((name, re.compile(p)) for name, p in patterns), only_text
    )


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern))


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return list offsets and the concatenated indices of all ``[start, stop)`` ranges."""
    lengths = np.maximum(stops - starts, 0)
    offsets = _prefix_sum(lengths)
    return offsets, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _to_list_array(
    offsets: np.ndarray, values: pa.Array, elements: np.ndarray
) -> pa.Array:
    null_mask = pa.array(elements == _ABSENT)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits must not fail the job.
        return text


def _parse_attributes(tag: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(tag)[1:]
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _tokenize_html(html: pa.Array) -> tuple[pa.DictionaryArray, pa.Array, np.ndarray]:
    """Return the markup tokens, the text after each token and the token offset of each page."""
    pages = pc.binary_join_element_wise("<!>", html.cast(pa.string()).fill_null(""), "")
    _, offsets, data = pages.buffers()
    page_offsets = np.frombuffer(offsets, np.int32, len(pages) + 1)
    html_bytes = np.frombuffer(data, np.uint8, page_offsets[-1])

    def split_buffer(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        boundaries = np.append(
            np.column_stack([starts, stops]), len(html_bytes)
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )

    # Fast path: nearly all tokens end at the next '>'. The rest fall back to the full regex.
    starts = np.flatnonzero(html_bytes[:-1] == ord("<"))
    starts = starts[_FOLLOWS_BRACKET[html_bytes[starts + 1]]]
    brackets = np.append(np.flatnonzero(html_bytes == ord(">")), len(html_bytes))
    next_starts = np.append(starts[1:], len(html_bytes))
    stops = np.minimum(brackets[brackets.searchsorted(starts)] + 1, next_starts)
    candidates = split_buffer(starts, stops)[::2].dictionary_encode()
    is_simple = _matches(candidates.dictionary, _WELL_QUOTED)
    is_simple &= ~_matches(candidates.dictionary, _RAW_TEXT_START)
    ambiguous = np.flatnonzero(~is_simple[candidates.indices])
    page_ends = page_offsets[page_offsets.searchsorted(starts[ambiguous], "right")]
    cursor = 0
    for index, start, page_end in zip(
        ambiguous.tolist(), starts[ambiguous].tolist(), page_ends.tolist()
    ):
        if start >= cursor:
            stops[index] = cursor = _MARKUP.match(data, start, page_end).end()

    # Discard false matches inside comments, scripts and quoted attribute values.
    is_token = starts >= np.append(0, np.maximum.accumulate(stops)[:-1])
    tokens = split_buffer(starts[is_token], stops[is_token])
    return (
        tokens[::2].dictionary_encode(),
        tokens[1::2],
        starts[is_token].searchsorted(page_offsets),
    )


def _element_ends(tag_codes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each element's end index. Start tags have positive codes; end tags negate them."""
    ends = np.arange(len(tag_codes))
    is_start = tag_codes > 0
    is_start[roots[:-1]] = True
    ends[is_start] = np.repeat(roots[1:], np.diff(roots))[is_start]

    # Match well-nested tag pairs innermost first, so only the remaining tags need a stack.
    tags = np.flatnonzero(is_start | (tag_codes < 0))
    while True:
        codes = tag_codes[tags]
        pairs = np.flatnonzero((codes[:-1] > 0) & (codes[:-1] == -codes[1:]))
        ends[tags[pairs]] = tags[pairs + 1]
        tags = np.delete(tags, np.append(pairs, pairs + 1))
        if len(pairs) * 50 < len(tags):
            break
    for tag, code in zip(tags.tolist(), tag_codes[tags].tolist()):
        if code == 0:
            stack, open_counts = [], Counter()
        elif code > 0:
            stack.append((tag, code))
            open_counts[code] += 1
        elif open_counts[-code]:
            closed_code = 0
            while closed_code != -code:
                start, closed_code = stack.pop()
                open_counts[closed_code] -= 1
                ends[start] = tag
    return np.append(ends, _ABSENT)


class _ParsedPages:
    """Pages as flat arrays: element ``i`` starts before text node ``i`` and ends at ``ends[i]``."""

    def __init__(self, html: pa.Array):
        markup, self.runs, roots = _tokenize_html(html)
        self.roots = np.where(html.is_valid(), roots[:-1], _ABSENT)
        # Pages from the same site repeat the same tags, so parse each distinct tag only once.
        tags = markup.dictionary
        self.tag_of = markup.indices.to_numpy().astype(np.intp)
        self.attributes = functools.cache(
            lambda tag: _parse_attributes(tags[tag].as_py())
        )

        slash, name = pc.extract_regex(tags, _TAG).flatten()
        is_tag = np.asarray(pc.ends_with(tags, ">")) & ~_matches(tags, _RAW_TEXT_START)
        self.names = pc.if_else(is_tag, pc.utf8_lower(name), "").fill_null("")
        self.closes = np.asarray(pc.equal(slash.fill_null(""), "/"))
        is_standalone = np.asarray(pc.is_in(self.names, pa.array(["", *VOID_TAGS])))
        codes = self.names.dictionary_encode().indices.to_numpy() + 1
        codes = np.select([is_standalone, self.closes], [0, -codes], codes)
        self.ends = _element_ends(codes[self.tag_of], roots)

    def matching(self, selector: Selector) -> np.ndarray:
        """Return the indices of all matching elements, in document order."""
        is_match = np.asarray(pc.equal(self.names, selector.tag)) & ~self.closes
        for name, pattern in selector.attributes:
            values = (
                self.attributes(tag).get(name)
                for tag in np.flatnonzero(is_match).tolist()
            )
            is_match[is_match] = [
                value is not None and bool(pattern.search(value)) for value in values
            ]
        matches = np.flatnonzero(is_match[self.tag_of])
        if selector.only_text is None:
            return matches
        # If an element has a single text node, any descendant that doesn't wrap it has no text.
        text_counts = _prefix_sum(np.asarray(pc.not_equal(self.runs, "")))
        empty_counts = _prefix_sum(
            (text_counts[self.ends[:-1]] == text_counts[:-1])
            & ~self.closes[self.tag_of]
        )
        ends = self.ends[matches]
        matches = matches[
            (text_counts[ends] - text_counts[matches] == 1)
            & (empty_counts[ends] == empty_counts[matches])
        ]
        return matches[_matches(self.text_runs(matches)[1], selector.only_text)]

    def first(self, selector: Selector, parents: np.ndarray) -> np.ndarray:
        """Return the index of each parent's first matching descendant, or ``_ABSENT``."""
        matches = self.matching(selector)
        next_match = np.append(matches, _ABSENT)[matches.searchsorted(parents, "right")]
        return np.where(next_match < self.ends[parents], next_match, _ABSENT)

    def text_runs(
        self, elements: np.ndarray, strip: bool = False
    ) -> tuple[np.ndarray, pa.Array]:
        """Return list offsets and the decoded, non-empty text nodes within each element."""
        offsets, indices = _expand_ranges(elements, self.ends[elements])
        texts = self.runs.take(indices)
        has_entity = pc.match_substring(texts, "&")
        decoded = pa.array(
            map(_decode_entities, texts.filter(has_entity).to_pylist()), pa.string()
        )
        texts = pc.replace_with_mask(texts, has_entity, decoded)
        texts = pc.utf8_trim_whitespace(texts) if strip else texts
        is_non_empty = pc.not_equal(texts, "")
        return _prefix_sum(np.asarray(is_non_empty))[offsets], texts.filter(
            is_non_empty
        )


class Field(NamedTuple):
    """A value extracted from the element at ``path``, following the first match at each step."""

    path: Sequence[Selector]
    data_type: DataType
    take: Callable[[_ParsedPages, np.ndarray], pa.Array]

    def read(self, pages: _ParsedPages, elements: np.ndarray) -> pa.Array:
        for selector in self.path:
            elements = pages.first(selector, elements)
        return self.take(pages, elements)


def presence(*path: Selector) -> Field:
    """Build a field that indicates whether the element exists."""
    return Field(path, BooleanType(), lambda _, elements: pa.array(elements != _ABSENT))


def text(*path: Selector) -> Field:
    """Build a field that extracts the element's full text, preserving whitespace."""

    def extract(pages: _ParsedPages, elements: np.ndarray) -> pa.Array:
        return pc.binary_join(_to_list_array(*pages.text_runs(elements), elements), "")

    return Field(path, StringType(), extract)


def nodes(*path: Selector) -> Field:
    """Build a field that extracts the element's trimmed, non-empty text nodes."""

    def extract(pages: _ParsedPages, elements: np.ndarray) -> pa.Array:
        return _to_list_array(*pages.text_runs(elements, strip=True), elements)

    return Field(path, ArrayType(StringType()), extract)


def attribute(name: str, *path: Selector) -> Field:
    """Build a field that extracts the given attribute from the element."""

    def extract(pages: _ParsedPages, elements: np.ndarray) -> pa.Array:
        tags = pa.array(
            pages.tag_of[elements], mask=elements == _ABSENT
        ).dictionary_encode()
        values = [
            pages.attributes(tag).get(name) for tag in tags.dictionary.to_pylist()
        ]
        return pa.array(values, pa.string()).take(tags.indices)

    return Field(path, StringType(), extract)


def records(
    container: Sequence[Selector], item: Selector, fields: Mapping[str, Field]
) -> Field:
    """Build a field that extracts ``fields`` per item, at any depth, in the first container."""

    def extract(pages: _ParsedPages, parents: np.ndarray) -> pa.Array:
        items = pages.matching(item)
        offsets, indices = _expand_ranges(
            *items.searchsorted([parents + 1, pages.ends[parents]])
        )
        columns = [field.read(pages, items[indices]) for field in fields.values()]
        return _to_list_array(
            offsets, pa.StructArray.from_arrays(columns, list(fields)), parents
        )

    return Field(container, ArrayType(_struct_type(fields)), extract)


def _struct_type(fields: Mapping[str, Field]) -> StructType:
    return StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``_MAX_SLICE_BYTES`` of ``html``, or a single oversized page."""
    byte_offsets = _prefix_sum(pc.binary_length(batch["html"]).fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        stop = max(
            start + 1,
            byte_offsets.searchsorted(byte_offsets[start] + _MAX_SLICE_BYTES, "right")
            - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def select_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace ``html`` with one column per field, null where the page or element is missing.

    This step blocks predicate pushdown and column pruning, so filter and project ``pages`` first.
    """
    set_default_batch_bytes(pages.sparkSession, _MAX_SLICE_BYTES)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                parsed = _ParsedPages(chunk["html"])
                chunk = chunk.drop_columns(["html"])
                for name, field in fields.items():
                    chunk = chunk.append_column(name, field.read(parsed, parsed.roots))
                yield chunk
        # Python workers are reused and would otherwise retain Arrow buffers while idle.
        pa.default_memory_pool().release_unused()

    passthrough_fields = pages.drop("html").schema.fields
    return pages.mapInArrow(
        parse_batches, StructType(passthrough_fields + _struct_type(fields).fields)
    )


# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
