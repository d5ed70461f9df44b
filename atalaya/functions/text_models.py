"""Default text models that need no downloaded weights. Jobs accept any callable with the same signature."""

import hashlib
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from atalaya.functions.text import WORD_PATTERN

LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}]+"

# Lexicon for the default sentiment scorer.
POSITIVE_WORDS = frozenset({"genial", "gracias", "excelente", "encanta"})
NEGATIVE_WORDS = frozenset({"malo", "aburrido", "horrible", "mentira"})


@dataclass(frozen=True)
class HashingEncoder:
    """Encode texts as L2-normalised token counts, bucketed by the first byte of each token's MD5 hash."""

    dimensions: int
    token_pattern: str
    lower_case: bool

    def __call__(self, texts: list[str]) -> np.ndarray:
        get_bucket = cache(self._slot)
        vectors = np.zeros((len(texts), self.dimensions))
        for vector, text in zip(vectors, texts, strict=True):
            if counts := Counter(regex.findall(self.token_pattern, text)):
                vector += np.bincount(
                    list(map(get_bucket, counts)),
                    list(counts.values()),
                    self.dimensions,
                )
                vector /= np.linalg.norm(vector)
        return vectors

    def _slot(self, token: str) -> int:
        token = token.lower() if self.lower_case else token
        return (
            hashlib.md5(token.encode(), usedforsecurity=False).digest()[0]
            % self.dimensions
        )


@dataclass(frozen=True)
class LexiconScorer:
    """Label texts POS, NEG or NEU by comparing their positive and negative word counts.

    Input is truncated to `max_tokens`, as in the sentence models this scorer substitutes for.
    Set it to None to disable truncation.
    """

    positive: frozenset[str] = POSITIVE_WORDS
    negative: frozenset[str] = NEGATIVE_WORDS
    max_tokens: int | None = 512

    def __call__(self, texts: list[str]) -> list[str]:
        return [self._label(text) for text in texts]

    def _label(self, text: str) -> str:
        tokens = map(
            str.lower, regex.findall(LETTERS_AND_DIGITS, text)[: self.max_tokens]
        )
        polarity = sum(
            (token in self.positive) - (token in self.negative) for token in tokens
        )
        return "POS" if polarity > 0 else "NEG" if polarity < 0 else "NEU"


ARTICLE_ENCODER = HashingEncoder(32, LETTERS_AND_DIGITS, lower_case=True)
CHANNEL_ENCODER = HashingEncoder(64, WORD_PATTERN, lower_case=False)
SENTIMENT_SCORER = LexiconScorer()
WHOLE_TEXT_SCORER = LexiconScorer(max_tokens=None)
