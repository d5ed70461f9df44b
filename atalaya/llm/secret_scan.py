"""Detect secrets in text using known patterns and sliding-window Shannon entropy.

Long runs of a character class are candidates. A window slides over each one, tracking character
counts and the sum of count * log2(count), updated incrementally from the characters entering and
leaving. If any window reaches the class's entropy threshold, the whole candidate is flagged unless it
matches the allow-list. This detects keys even inside long, low-entropy padding.

The scan uses only column expressions, so it requires no shuffle. Null is treated as empty text and
produces no spans. Rows are processed independently, regardless of id.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    concat,
    exists,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from atalaya.llm.columns import doc_id, doc_text, let, array_cumsum

# Sums of count * log2(count) use fixed-point integers so rounding error does not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 24
# Windows per chunk. Chunking bounds memory and lets the scan of a large blob stop at the first high-entropy chunk.
_CHUNK_LENGTH = 512


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: leftmost matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        return (
            length(
                regexp_extract(match, self.pattern, self.group) if self.group else match
            )
            >= self.min_length
        )


@dataclass(frozen=True)
class CharacterClass:
    """Matches runs of an ASCII `alphabet` in which some `window` has at least `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        escaped_chars = "".join(
            char if char.isalnum() else f"\\{char}" for char in self.alphabet
        )
        return f"[{escaped_chars}]{{{self.window},}}"

    def accepts(self, candidate: Column) -> Column:
        def has_high_entropy_chunk(content: Column) -> Column:
            def get_chunk(start: Column) -> Column:
                return substring(content, start, _CHUNK_LENGTH + self.window - 1).cast(
                    "string"
                )

            starts = sequence(
                lit(1), length(content) - self.window + 1, lit(_CHUNK_LENGTH)
            )
            return exists(
                starts, lambda start: self._has_random_window(get_chunk(start))
            )

        return let(candidate.cast("binary"), has_high_entropy_chunk)

    def _has_random_window(self, candidate: Column) -> Column:
        """Check whether any window reaches the entropy threshold.

        Entropy is log2(window) - sum / window. The window is initially filled with padding (symbol 0).
        """
        terms = [
            round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
            for count in range(self.window + 1)
        ]
        max_sum = (
            math.ceil(
                self.window
                * (math.log2(self.window) - self.min_bits)
                * _FIXED_POINT_SCALE
            )
            + self.window
        )
        deltas = lit([after - before for before, after in pairwise(terms)]).cast(
            "array<bigint>"
        )

        def make_state(counts: Column, total: Column) -> Column:
            return struct(counts.alias("counts"), total.alias("total"))

        def is_high_entropy(state: Column) -> Column:
            return (state["counts"][0] == 0) & (state["total"] <= max_sum)

        def slide(state: Column, step: Column) -> Column:
            counts = state["counts"]
            entering = step["entering"]
            leaving = step["leaving"]
            next_state = make_state(
                transform(
                    counts,
                    lambda n, i: n
                    + (i == entering).cast("int")
                    - (i == leaving).cast("int"),
                ),
                state["total"] + deltas[counts[entering]] - deltas[counts[leaving] - 1],
            )
            return when(
                (entering == leaving) | is_high_entropy(state), state
            ).otherwise(next_state)

        def make_steps(symbols: Column) -> Column:
            leaving = F.slice(concat(lit([0] * self.window), symbols), 1, size(symbols))
            return zip_with(
                symbols,
                leaving,
                lambda new, old: struct(new.alias("entering"), old.alias("leaving")),
            )

        symbols = transform(
            split(candidate, ""), lambda char: position(char, lit(self.alphabet))
        )
        initial_counts = lit([self.window] + [0] * len(self.alphabet)).cast(
            "array<int>"
        )
        return aggregate(
            let(symbols, make_steps),
            make_state(initial_counts, lit(terms[-1]).cast("bigint")),
            slide,
            is_high_entropy,
        )


# Credential assignments, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=4.0,
    ),
)
# Known false positives: numbers, UUIDs, words and paths, placeholders, alphabets and integrity hashes.
ALLOW_LIST = (
    r"\A[0-9+/_-]+\z",
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    r"\A[A-Za-z][a-z/_-]+\z|\A[A-Z/_-]+\z",
    r"\A(?:[A-Z]?[a-z]{2,}+|[/_-][a-z]?[0-9]{0,4}+)++\z",
    r"(?i)example|placeholder|changeme|dummy|redacted",
    r"(?i)abcdefghij|0123456789",
    r"\Asha(?:1|256|384|512)-",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. `allow_list` holds regular expressions and applies only to `classes`."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return an array of (`kind`, `start`, `end`) structs, sorted by start and then rule order.

        Offsets are in code points, and `end` is exclusive.
        """
        rule_spans = [
            self._spans_of(text, rule, i)
            for i, rule in enumerate([*self.shapes, *self.classes])
        ]
        return transform(sort_array(concat(*rule_spans)), lambda span: span["span"])

    def _spans_of(
        self, text: Column, rule: SecretPattern | CharacterClass, rule_idx: int
    ) -> Column:
        def is_secret(match: Column) -> Column:
            if isinstance(rule, SecretPattern) or not self.allow_list:
                return rule.accepts(match)
            return ~match.rlike(
                "|".join(f"(?:{pattern})" for pattern in self.allow_list)
            ) & rule.accepts(match)

        def make_span(match: Column, end: Column) -> Column:
            start = (end - length(match)).alias("start")
            span = struct(lit(rule.kind).alias("kind"), start, end.alias("end"))
            return when(
                is_secret(match),
                struct(start, lit(rule_idx).alias("place"), span.alias("span")),
            )

        def locate_matches(matches: Column) -> Column:
            """Compute spans from cumulative gap and match lengths. Most texts have no matches and skip the split."""
            gaps = when(
                size(matches) > 0, F.slice(split(text, rule.pattern), 1, size(matches))
            )
            lengths = zip_with(
                gaps.otherwise(matches),
                matches,
                lambda gap, match: length(gap) + length(match),
            )
            return array_compact(zip_with(matches, array_cumsum(lengths), make_span))

        return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return the `doc_id` and detected secret `spans` for each row of `docs`."""
    return docs.select(doc_id(), rules.spans(doc_text()).alias("spans"))
