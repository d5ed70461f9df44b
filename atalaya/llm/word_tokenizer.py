"""Tokenize batches of texts with a `tokenizers` tokenizer, caching the token ids of each distinct word."""

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from atalaya.llm.batches import PieceCache, as_lists, to_int_list_array, split_words

# Config of lowercasing word tokenizers. With it, no token spans whitespace or a letter-to-punctuation boundary.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_SPLIT_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin-1 letters, which this config normalises independently of any adjacent Latin-1 letters.
_LETTERS_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>{_LETTERS_PATTERN.pattern})(?P<marks>[!-&(-/:;?@]*)$"
)


class WordTokenizer:
    """Encode texts to the same token ids as the library, without added special tokens, padding or truncation.

    If the tokenizer config allows it, each distinct word is tokenized once and cached. Otherwise texts
    are encoded whole. Broadcast an instance so that each worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._word_by_word = all(
            config[section] == expected
            for section, expected in _PER_WORD_CONFIG.items()
        ) and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._word_by_word:
            return self._words(split_words(texts))
        return to_int_list_array(
            [self._encode(text) for text in texts.fill_null("").to_pylist()]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _words(self) -> PieceCache:
        """The word cache. Parts are cached too, as many words differ only in case or trailing punctuation."""
        encode_part = self._part_encoder()
        part_cache = PieceCache(
            lambda misses: to_int_list_array(
                list(map(encode_part, misses.to_numpy(zero_copy_only=False)))
            )
        )
        return PieceCache(
            lambda misses: part_cache(_split_trailing_punctuation(misses))
        )

    def _part_encoder(self) -> Callable[[str], list[int]]:
        """Build a part encoder. For letter-only parts, a lookup table replaces normalisation and pre-tokenization."""
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_map = [
            (
                pre_tokenize(normalise(char))[0][0]
                if _LETTERS_PATTERN.match(char)
                else char
            )
            for char in map(chr, range(256))
        ]
        tokenize = self._tokenizer.model.tokenize

        def encode(part: str) -> list[int]:
            if _LETTERS_PATTERN.fullmatch(part):
                return [token.id for token in tokenize(part.translate(char_map))]
            return self._encode(part)

        return encode


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each word into [lowercased letters, trailing punctuation], or [word, ""] if it has another form."""
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    parts = pa.concat_arrays(
        [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
    )
    return as_lists(
        parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel()),
        np.arange(0, len(parts) + 1, 2),
    )
