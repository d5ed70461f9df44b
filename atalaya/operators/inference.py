"""Run batch inference with a user-supplied text model inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]
Scorer = Callable[[list[str]], Sequence[str]]

BATCH_SIZE = 128


def _predict_in_batches(model: Callable, texts: list[str], batch_size: int) -> Iterator:
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        results = model(batch)
        if len(results) != len(batch):
            raise ValueError(
                f"the model gave {len(results)} results for {len(batch)} texts"
            )
        yield from results


def encode(
    text: Column | str, encoder: Encoder, batch_size: int = BATCH_SIZE
) -> Column:
    """Return the embedding of each text. Null is encoded as an empty string."""

    def encode_texts(texts: pa.Array) -> pa.Array:
        batches = (
            texts[i : i + batch_size].fill_null("").to_pylist()
            for i in range(0, len(texts), batch_size)
        )
        vectors = (
            vector
            for batch in batches
            for vector in _predict_in_batches(encoder, batch, batch_size)
        )
        return pa.array(
            [np.asarray(vector, np.float64) for vector in vectors],
            pa.list_(pa.float64()),
        )

    return arrow_udf(encode_texts, "array<double>")(text)


def label_nested_texts(
    texts: Column, scorer: Scorer, batch_size: int = BATCH_SIZE
) -> Column:
    """Label nested arrays of texts without a shuffle, preserving their shape. Null and blank texts map to null."""

    def is_non_blank(text: str | None) -> bool:
        return bool(text) and not text.isspace()

    def label_texts(nested: pa.Array) -> pa.Array:
        rows = [[group or [] for group in row or []] for row in nested.to_pylist()]
        flat_texts = [
            text
            for row in rows
            for group in row
            for text in group
            if is_non_blank(text)
        ]
        labels = _predict_in_batches(scorer, flat_texts, batch_size)
        return pa.array(
            [
                [
                    [next(labels) if is_non_blank(text) else None for text in group]
                    for group in row
                ]
                for row in rows
            ],
            pa.list_(pa.list_(pa.string())),
        )

    return arrow_udf(label_texts, "array<array<string>>")(texts)
