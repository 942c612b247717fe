"""Detect and mask credentials using built-in Spark functions, without a shuffle.

Secrets with a known format are matched by regex. Others are detected by entropy: in every long run of a character
class, allow-listed substrings are blanked out and a window slides over the rest. Windows whose Shannon entropy reaches
the class's threshold are merged into spans. This detects a key embedded in a URL while preserving the words around it.
"""

import codecs
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from matchlake.llm.columns import select_texts, row_struct, sanitize_text
from matchlake.operators.rows import evaluate_once, let


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one secret type. Capture ``group`` must end the match and have a minimum length of ``least``.

    With ``whole_match``, the span also includes the matched text before the group, such as a setting's name.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet, excluding whitespace, and the entropy threshold for its windows in bits per character."""

    kind: str
    alphabet: str
    bits: float
    window: int = 24

    @property
    def shape(self) -> SecretPattern:
        """The pattern matching runs of this alphabet that are at least one window long."""
        codes = set(map(ord, self.alphabet))
        range_starts, range_ends = (
            sorted(code for code in codes if code + step not in codes)
            for step in (-1, 1)
        )
        char_regex = (
            "["
            + "".join(
                rf"\x{{{a:x}}}-\x{{{b:x}}}"
                for a, b in zip(range_starts, range_ends, strict=True)
            )
            + "]"
        )
        return SecretPattern(
            self.kind, f"(?<!{char_regex}){char_regex}{{{self.window},}}", self.window
        )


SHAPES = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 4.0
    ),
)
# Segment boundaries. A segment is the text between separators in a path or an identifier.
_START, _END = r"(?<![^/_-])", r"(?![^/_-])"
# Known false positives: substrings that can have high entropy but are not secrets.
ALLOW_LIST = (
    # Checksums prefixed with their algorithm, and UUIDs.
    rf"{_START}(?:md5|sha\d+)-.*",
    rf"{_START}\p{{XDigit}}{{8}}(?:-\p{{XDigit}}{{4}}){{3}}-\p{{XDigit}}{{12}}{_END}",
    # Three or more consecutive word or number segments, as in paths, dates and titles.
    rf"[/_-]?{_START}(?:(?:[A-Z]?[a-z]++\d*+|[A-Z]++|\d++){_END}[/_-]*+){{3,}}+",
    # A word in lower, upper or camel case.
    rf"[/_-]?{_START}(?:[a-z]*+(?:[A-Z][a-z]{{2,}}+)++|[a-z]{{4,}}+|[A-Z]{{5,}}+{_END})\d{{0,4}}{_END}[/_-]?",
    # A segment containing sequential characters or a placeholder.
    rf"{_START}(?=[^/_-]*?(?i:abcdefgh|01234567|example|placeholder|xxxxxx))[^/_-]++",
)

_BLANK_CHAR = " "
_SUMS_PER_BLOCK = 256
_WINDOWS_PER_BLOCK = 1024
# Weights are fixed-point multiples of this unit, so adding and subtracting terms accumulates no rounding error.
_WEIGHT_UNIT = 2.0**-40


def _running_totals(values: Column) -> Column:
    """Return the cumulative sums of an array. Appending copies the array, so long arrays are summed in blocks."""

    def prefix_sums(start: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return let(
            prefix_sums(F.lit(0), block_sums),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        prefix_sums(offsets[i], block), 2, _SUMS_PER_BLOCK
                    ),
                )
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(_SUMS_PER_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, _SUMS_PER_BLOCK))

    return let(let(values, split_into_blocks), accumulate_blocks)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _full_span(secret: Column) -> Column:
    return F.array(_make_span(F.lit(0), F.length(secret)))


def _find_pattern_spans(
    text: Column,
    rule: SecretPattern,
    rank: int,
    find_subspans: Callable[[Column], Column],
) -> Column:
    """Find spans within a pattern's matches. Spark has no match offsets, so they are summed from gap and match lengths."""

    def get_match_spans(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        span_text = match if rule.whole_match else secret

        def shift_spans(offset: Column) -> Column:
            def to_ranked_span(subspan: Column) -> Column:
                span_start, span_end = (
                    (offset + subspan[name]).alias(name) for name in ("start", "end")
                )
                return F.struct(span_start, F.lit(rank).alias("rank"), span_end)

            return F.transform(find_subspans(span_text), to_ranked_span)

        return F.when(
            F.length(secret) >= rule.least, let(end - F.length(span_text), shift_spans)
        ).otherwise(F.array())

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.flatten(
            F.zip_with(matches, _running_totals(lengths), get_match_spans)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _blank_out_matches(text: Column, pattern: str) -> Column:
    """Replace each match with the same number of blanks, preserving offsets."""

    def append_blanks(gap: Column, match: Column) -> Column:
        return F.concat_ws("", gap, F.repeat(F.lit(_BLANK_CHAR), F.length(match)))

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_join(F.zip_with(F.split(text, pattern), matches, append_blanks), "")


def _scan_entropy_windows(block: Column, char_class: CharacterClass) -> Column:
    """Return alternating start and end offsets of the merged high-entropy windows in a short string.

    A window's entropy is ``log2(window) - weight / window``, where ``weight`` sums ``c * log2(c)`` over its character
    counts. Each step updates two counts and their two terms in the weight. The counts are packed as bit fields in a few
    64-bit words, and each character is encoded as its field's bit offset. The window initially contains only blanks.
    """
    window = char_class.window
    field_bits = char_class.window.bit_length()
    fields_per_word = 63 // field_bits
    bit_offsets = {
        ord(char): 64 * (i // fields_per_word) + field_bits * (i % fields_per_word)
        for i, char in enumerate(_BLANK_CHAR + char_class.alphabet)
    }
    terms = [
        round(count * math.log2(count or 1) / _WEIGHT_UNIT)
        for count in range(window + 1)
    ]
    term_deltas = F.lit([curr - prev for prev, curr in pairwise(terms)])
    max_weight = round(
        window * (math.log2(window) - char_class.bits + 1e-9) / _WEIGHT_UNIT
    )

    def make_state(
        counts: Column, weight: Column, bounds: Column, span_end: Column
    ) -> Column:
        return F.struct(
            counts.alias("counts"),
            weight.alias("weight"),
            bounds.alias("bounds"),
            span_end.alias("reach"),
        )

    def scan_symbols(symbols: Column) -> Column:
        def advance_window(acc: Column, end: Column) -> Column:
            """Check the entropy of the window ending at ``end``, then advance it by one character."""
            counts = acc["counts"]
            outgoing = symbols[end]
            incoming = symbols[end + window]
            start = end - window

            def get_count(bit_offset: Column) -> Column:
                field = F.call_function(
                    "shiftright", counts[F.shiftright(bit_offset, 6)], bit_offset
                )
                return field.bitwiseAND((1 << field_bits) - 1).cast("int")

            def get_increment(bit_offset: Column, word_idx: Column) -> Column:
                increment = F.call_function(
                    "shiftleft", F.lit(1).cast("long"), bit_offset
                )
                return F.when(
                    F.shiftright(bit_offset, 6) == word_idx, increment
                ).otherwise(0)

            is_high_entropy = (acc["weight"] <= max_weight) & (get_count(F.lit(0)) == 0)
            new_bounds = F.concat(acc["bounds"], F.array(acc["reach"], start))
            weight_delta = F.when(incoming == outgoing, 0).otherwise(
                term_deltas[get_count(incoming)] - term_deltas[get_count(outgoing) - 1]
            )
            return make_state(
                F.transform(
                    counts,
                    lambda word, i: word
                    + get_increment(incoming, i)
                    - get_increment(outgoing, i),
                ),
                acc["weight"] + weight_delta,
                F.when(is_high_entropy & (start > acc["reach"]), new_bounds).otherwise(
                    acc["bounds"]
                ),
                F.when(is_high_entropy, end).otherwise(acc["reach"]),
            )

        def finalize_bounds(acc: Column) -> Column:
            return F.slice(
                F.array_append(acc["bounds"], acc["reach"]), 2, F.size(acc["bounds"])
            )

        initial_counts = F.lit(
            [window] + [0] * (len(char_class.alphabet) // fields_per_word)
        ).cast("array<long>")
        initial_state = make_state(
            initial_counts,
            F.lit(terms[window]).cast("long"),
            F.array().cast("array<int>"),
            F.lit(-1),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.length(block)),
            initial_state,
            advance_window,
            finalize_bounds,
        )

    offset_lookup = F.from_json(
        F.lit(str([bit_offsets.get(code, 0) for code in range(max(bit_offsets) + 1)])),
        "array<int>",
    )
    padded = F.concat(F.lit(_BLANK_CHAR * window), block, F.lit(_BLANK_CHAR))
    return let(
        F.transform(F.split(padded, ""), lambda char: offset_lookup[F.ascii(char)]),
        scan_symbols,
    )


def find_high_entropy_spans(text: Column, char_class: CharacterClass) -> Column:
    """Return ``start, end`` of the merged windows that reach the entropy threshold and contain no blanks.

    The text must use the class's alphabet. Long strings are scanned in overlapping blocks to keep time and memory linear.
    """

    def scan_block(block: Column, block_idx: Column) -> Column:
        return F.transform(
            _scan_entropy_windows(block, char_class),
            lambda bound: bound + block_idx * _WINDOWS_PER_BLOCK,
        )

    def merge_spans(bounds: Column) -> Column:
        starts = F.filter(
            bounds,
            lambda bound, i: (i % 2 == 0) & ((i == 0) | (bound > F.get(bounds, i - 1))),
        )
        ends = F.filter(
            bounds,
            lambda bound, i: (i % 2 == 1)
            & F.coalesce(bound < F.get(bounds, i + 1), F.lit(True)),
        )
        return F.zip_with(starts, ends, _make_span)

    block_regex = f"(?=(.{{1,{_WINDOWS_PER_BLOCK + char_class.window - 1}}})).{{1,{_WINDOWS_PER_BLOCK}}}"
    return let(
        F.flatten(
            F.transform(F.regexp_extract_all(text, F.lit(block_regex), 1), scan_block)
        ),
        merge_spans,
    )


def find_secret_spans(
    text: Column,
    shapes: Sequence[SecretPattern] = SHAPES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``kind, start, end`` in code points (end exclusive), sorted by start, then by detector order.

    Matches of the same kind never overlap; matches of different kinds may. The allow-list regexes are applied to each
    character class run and exclude what they match from the entropy scan. They never suppress a match from ``shapes``.
    """
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def make_entropy_detector(char_class: CharacterClass) -> Callable[[Column], Column]:
        return lambda candidate: find_high_entropy_spans(
            _blank_out_matches(candidate, allow_regex), char_class
        )

    def run_detectors(text: Column) -> Column:
        detectors = [(rule, _full_span) for rule in shapes] + [
            (char_class.shape, make_entropy_detector(char_class))
            for char_class in classes
        ]
        return F.concat(
            *(
                _find_pattern_spans(text, rule, rank, find_subspans)
                for rank, (rule, find_subspans) in enumerate(detectors)
            )
        )

    kinds = F.lit([rule.kind for rule in (*shapes, *classes)])
    return F.transform(
        F.sort_array(let(text, run_detectors)),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end")),
        ),
    )


def scan_secrets(documents: DataFrame, **scan_options: Sequence) -> DataFrame:
    """Return ``doc_id, spans`` per row; see ``find_secret_spans`` for the format and options. Null texts have no spans."""
    return select_texts(documents).select(
        evaluate_once(
            "doc_id", find_secret_spans(F.col("text"), **scan_options).alias("spans")
        )
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single mask.

    The text is sliced as fixed-width UTF-32, so seeking to an offset does not require a scan from the start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_gap(utf32_text: Column, gap: Column) -> Column:
        gap_bytes = F.substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["size"])
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    unmasked_parts = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: F.transform(gaps, lambda gap: extract_gap(utf32_text, gap)),
    )
    return F.array_join(unmasked_parts, mask)


def mask_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    length_column: str | None = None,
    **scan_options: Sequence,
) -> DataFrame:
    """Replace each secret with ``mask``, keeping all rows and columns. Null texts and texts without secrets are unchanged.

    If ``length_column`` is an integer column, it is updated in the rows where it matched the original text length.
    """
    text, row = sanitize_text(), F.col("row")
    masked = let(
        find_secret_spans(text, **scan_options),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    updated_row = row.withField("text", F.coalesce("masked", row["text"]))
    length_type = (
        documents.schema[length_column].dataType
        if length_column in documents.columns
        else None
    )
    if isinstance(length_type, IntegralType):
        length = F.when(
            row[length_column] == F.length(row["text"]),
            F.length("masked").try_cast(length_type),
        )
        updated_row = updated_row.withField(
            length_column, F.coalesce(length, row[length_column])
        )
    return documents.select(row_struct(), evaluate_once(masked.alias("masked"))).select(
        F.inline(F.array(updated_row))
    )
