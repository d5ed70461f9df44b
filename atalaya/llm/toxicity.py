"""Score document toxicity using ordinal regression on sparse text features.

Features are lowercased runs of letters and their prefixes of three to eight letters, which capture
inflections of an abusive stem in any language. Each feature is hashed and has the value
log2(1 + count). Weights are non-negative, so adding benign text cannot lower a score.

The model is fitted on a bounded sample of labelled documents. Scoring processes each text in full
during the scan, with no shuffle. Null or empty text has no features and gets the model's lowest
severity. Rows are scored independently, regardless of id. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from atalaya.llm.batches import (
    PieceCache,
    as_lists,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    split_words,
    text_slices,
    text_spans,
)
from atalaya.llm.columns import doc_id
from atalaya.llm.feature_table import FeatureTable, SparseRows
from atalaya.llm.ordinal import OrdinalModel, fit_ordinal
from atalaya.session import parallelism, create_small_df
from atalaya.sources.files import Location

MAX_LABELLED = 20_000
PENALTY = 0.3
STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Predicts severity grades, where grade 0 is non-toxic."""

    ordinal: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str,
        max_labelled: int = MAX_LABELLED,
        penalty: float = PENALTY,
    ) -> "ToxicityModel":
        """Fit on the integer `grade_col` of `labels`, using at most `max_labelled` documents sampled by hash.

        Labels with a null or negative grade or an unknown `doc_id` are ignored. A document with multiple
        labels takes the highest. If no grade is above 0, the model predicts non-toxic for every document.
        """
        return cls(
            fit_ordinal(
                *_sample_labelled_docs(docs, labels, grade_col, max_labelled), penalty
            )[0]
        )

    @classmethod
    def fit_flags(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag_col: str,
        max_labelled: int = MAX_LABELLED,
        penalty: float = PENALTY,
    ) -> "ToxicityModel":
        """Fit a three-grade model (non-toxic, mild, severe) from binary toxicity labels.

        An initial binary model learns weights for abusive terms. Flagged documents that score above
        the median of all flagged documents are labelled severe for the second fit.
        """
        table, flags = _sample_labelled_docs(docs, labels, flag_col, max_labelled)
        flags = np.sign(flags)
        binary_model, columns = fit_ordinal(table, flags, penalty)
        if not flags.any():
            return cls(binary_model)
        scores = binary_model.weights @ columns.values
        return cls(
            fit_ordinal(
                table,
                flags * (1 + (scores > np.median(scores[flags > 0]))),
                penalty,
                columns,
            )[0]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        if (params := Location(spark, path).read_json()) is None:
            raise FileNotFoundError(path)
        return cls(
            OrdinalModel(**{name: np.array(values) for name, values in params.items()})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(
            {name: values.tolist() for name, values in vars(self.ordinal).items()}
        )

    def rate(self, text: Column | str) -> Column:
        """Return a struct of expected `severity`, median `grade` and `p_toxic`, the probability of a grade above 0."""

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in map(
                _FeatureHasher(only=self.ordinal.features), text_slices(batches)
            ):
                probs = self.ordinal.exceedances(features)
                fields = [
                    probs.sum(axis=1),
                    (probs >= 0.5).sum(axis=1, dtype=np.int32),
                    probs.max(axis=1, initial=0),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["severity", "grade", "p_toxic"]
                )

        return arrow_udf(score_texts, "severity double, grade int, p_toxic double")(
            text
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `severity`, `grade`, `p_toxic` and `toxic` (`p_toxic >= threshold`) for each row of `docs`."""
    scored = docs.select(doc_id(), model.rate("text").alias("rating"))
    return scored.select(
        "doc_id", "rating.*", (col("rating.p_toxic") >= threshold).alias("toxic")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows with a toxicity probability below `threshold`, keeping all columns."""
    return docs.where(model.rate("text")["p_toxic"] < threshold)


class _FeatureHasher:
    """Converts texts to sparse rows of hashed features. Pass `only` to restrict them to a model's features."""

    def __init__(self, only: np.ndarray | None = None):
        self._only, self._of_words = only, PieceCache(self._hash_words)

    def __call__(self, texts: pa.Array) -> SparseRows:
        hashes = self._of_words(split_words(texts))
        packed_keys, counts = np.unique_counts(
            parent_indices(list_lengths(hashes)) << 32 | hashes.values.to_numpy()
        )
        lengths = np.bincount(packed_keys >> 32, minlength=len(texts))
        return SparseRows(
            lengths,
            packed_keys.astype(np.int32),
            np.log2(1 + counts).astype(np.float32),
        )

    def _hash_words(self, words: pa.Array) -> pa.ListArray:
        letter_runs = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+")
        terms = letter_runs.flatten().dictionary_encode()
        n_letters = pc.utf8_length(terms.dictionary).to_numpy()
        prefixes = [
            pc.utf8_slice_codeunits(terms.dictionary, 0, length)
            for length in STEM_LENGTHS
        ]
        term_hashes = ~hash_strings(terms.dictionary)
        hashes = (
            np.stack([term_hashes, *map(hash_strings, prefixes)], axis=1) >> 33
        ).astype(np.int32)
        mask = n_letters[:, None] >= [1, *STEM_LENGTHS]
        if self._only is not None:
            mask &= np.isin(hashes, self._only)
        features = as_lists(hashes[mask], lengths_to_offsets(mask.sum(axis=1))).take(
            terms.indices
        )
        return as_lists(
            features.values,
            features.offsets.to_numpy()[lengths_to_offsets(list_lengths(letter_runs))],
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_docs: int
) -> tuple[FeatureTable, np.ndarray]:
    """Sample up to `max_docs` labelled documents and return their features and grades."""

    def featurise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, SparseRows]]:
        hasher = _FeatureHasher()
        for chunk in (
            batch[start:end]
            for batch in batches
            for start, end in text_spans(batch["text"])
        ):
            yield chunk["row"].to_numpy(), hasher(chunk["text"])

    spark = docs.sparkSession
    texts = docs.select(doc_id(), "text")
    valid_labels = labels.select(
        doc_id(), col(grade_col).cast("int").alias("grade")
    ).where("grade >= 0")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).take(max_docs)
    row_indices = create_small_df(
        spark, enumerate(row.doc_id for row in sample), "row int, doc_id bigint"
    )
    sampled_texts = texts.join(broadcast(row_indices), "doc_id").repartition(
        parallelism(spark), "row"
    )
    examples = sampled_texts.groupBy("row").agg(F.max("text").alias("text"))
    return FeatureTable.of(examples, featurise, len(sample)), np.array(
        [row.grade for row in sample], int
    )
