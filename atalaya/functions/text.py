"""Tokenising, accent folding and light stemming of Spanish text.

Columns are analysed by Spark expressions. `term_of` applies the same rules to a single token, for
query parsing and highlighting.
"""

import sys
import unicodedata
from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    expr,
    floor,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    unhex,
    when,
)

from atalaya.functions.columns import as_column

# The most common Spanish function words.
STOP_WORDS = tuple("de la el en y a los las del que un una por con para se".split())

# (suffix, replacement) pairs for plural and gender suffixes; the first matching rule applies.
STEM_RULES = (
    ("eses", "es"),
    ("ces", "z"),
    ("os", ""),
    ("as", ""),
    ("es", ""),
    ("o", ""),
    ("a", ""),
    ("e", ""),
)
MIN_STEMMED_LENGTH = 5

WORD_PATTERN = r"[^ \t\n\r\f]+"
TOKEN_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
MINING_TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"

_FIRST_HANGUL, _LAST_HANGUL = "가", "힣"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalising the words."""
    return _extract_matches(text, WORD_PATTERN)


def tokenize(text: Column | str) -> Column:
    """Extract search index tokens: sequences of letters and digits with their combining marks."""
    return _extract_matches(text, TOKEN_PATTERN)


def extract_mining_terms(text: Column | str) -> Column:
    """Extract lowercased sequences of two or more letters, digits or underscores, preserving accents."""
    return _extract_matches(lower(text), MINING_TERM_PATTERN)


def normalize_word(word: str) -> str:
    """Lowercase a word, apply NFD normalisation and strip combining marks."""
    decomposed = unicodedata.normalize("NFD", word.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


def term_of(token: str) -> str | None:
    """Return a token's normalised, stemmed index term, or None for a stop word."""
    word = normalize_word(token)
    if word in STOP_WORDS:
        return None
    if len(word) >= MIN_STEMMED_LENGTH:
        for suffix, replacement in STEM_RULES:
            if word.endswith(suffix):
                return word.removesuffix(suffix) + replacement
    return word


def extract_query_terms(text: str) -> dict[int, str]:
    """Return the query terms keyed by token position. Removed stop words leave position gaps."""
    terms = map(term_of, regex.findall(TOKEN_PATTERN, text))
    return {position: term for position, term in enumerate(terms) if term}


@cache
def _build_accent_folding_table() -> tuple[str, str]:
    """Build `translate` arguments that map decomposable lowercase or caseless characters to a single base character."""
    characters = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    base_by_char = {
        char: normalize_word(char) for char in characters if char == char.lower()
    }
    base_by_char = {
        char: base
        for char, base in base_by_char.items()
        if len(base) == 1 and base != char
    }
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul_syllable(char: Column) -> Column:
    """Decompose a Hangul syllable into jamo arithmetically rather than by lookup (Unicode Standard, section 3.12)."""

    def to_jamo(base_code_point: int, offset: Column) -> Column:
        return decode(unhex(F.hex(offset + base_code_point)), "UTF-16BE")

    index = F.ascii(char) - ord(_FIRST_HANGUL)
    decomposed = concat(
        to_jamo(0x1100, floor(index / 588)),
        to_jamo(0x1161, floor(index % 588 / 28)),
        when(index % 28 > 0, to_jamo(0x11A7, index % 28)).otherwise(""),
    )
    return when(char.between(_FIRST_HANGUL, _LAST_HANGUL), decomposed).otherwise(char)


def fold(text: Column | str) -> Column:
    """Lowercase text and remove diacritics. ASCII text skips the lookups."""
    lowercased = lower(text)
    stripped = regexp_replace(
        translate(lowercased, *_build_accent_folding_table()), r"\p{M}+", ""
    )
    return when(octet_length(text) == length(text), lowercased).otherwise(stripped)


def decompose_hangul(text: Column | str) -> Column:
    """Decompose Hangul syllables, the only characters that decompose into several letters."""
    text = as_column(text)
    decomposed = array_join(transform(split(text, ""), _decompose_hangul_syllable), "")
    return when(text.rlike(f"[{_FIRST_HANGUL}-{_LAST_HANGUL}]"), decomposed).otherwise(
        text
    )


def stem(word_col: str) -> Column:
    """Apply the first matching rule in STEM_RULES to a column of accent-folded words."""
    when_clauses = " ".join(
        f"WHEN endswith({word_col}, '{suffix}') THEN left({word_col}, length({word_col}) - {len(suffix)}) || '{replacement}'"
        for suffix, replacement in STEM_RULES
    )
    return expr(
        f"CASE WHEN length({word_col}) < {MIN_STEMMED_LENGTH} THEN {word_col} {when_clauses} ELSE {word_col} END"
    )
