"""Semi-supervised document quality classification by co-training (Blum and Mitchell, 1998).

One classifier uses document content and the other page metadata. In each round, each provides high-confidence
pseudo-labels for the other to train on. Both are calibrated on a validation set, and their odds are multiplied.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.llm import words as w
from pedalgrid.llm.logistic import (
    Classifier,
    fit_classifier,
    log_loss,
    prior_logit,
    sigmoid,
)
from pedalgrid.sources.folders import materialize

VIEWS = ("content", "metadata")
TARGETS = ("quality", "toxic")
METADATA_COLUMNS = ("source", "lang")
MAX_LABELLED = 10_000
MAX_PSEUDO_LABELS = 500
_TOKEN_BITS = 22
_LOSS_TOLERANCE = 0.002
# Byte classes whose frequencies are used as features. All other ASCII bytes form one more class: symbols.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" \t\n\v\f\r",
    b".,",
    b"!?",
    range(128, 256),
)
_BYTE_CLASS_TABLE = bytes(
    next((i for i, members in enumerate(_BYTE_CLASSES, 1) if code in members), 0)
    for code in range(256)
)


@dataclass(frozen=True)
class CoTrainedModel:
    """Per-view classifiers for one target, with its prior log odds and the number of pseudo-labels each view accepted."""

    views: dict[str, Classifier]
    prior: float
    taught: dict[str, int]

    def probability(self, features: pa.RecordBatch) -> np.ndarray:
        """Combine the predictions of both views, assuming conditional independence given the label."""
        return sigmoid(
            sum(self.views[view].logits(features[view]) for view in VIEWS) - self.prior
        )


def extract_features(
    docs: DataFrame, metadata: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Extract both views as ``numbers`` and hashed ``tokens``, plus a ``family`` MinHash that near-duplicates usually share.

    Content features are byte class frequencies, word length, repetition and the set of words. Metadata features are the
    page's size and line count, and the values of the ``metadata`` columns, such as a source or host.
    """
    text = F.coalesce("text", F.lit(""))
    log_size = F.log1p(F.octet_length(text))
    log_lines = F.log1p(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    )
    tokens = [
        F.pmod(F.hash(F.lit(name), name), F.lit(2**_TOKEN_BITS)) for name in metadata
    ]
    metadata_view = F.struct(
        F.array(log_size, log_size * log_size, log_lines, log_lines * log_lines)
        .cast("array<float>")
        .alias("numbers"),
        F.array_distinct(F.array(*tokens).cast("array<int>")).alias("tokens"),
    )
    inputs = docs.select(
        F.col("doc_id").cast("bigint"),
        text.alias("text"),
        metadata_view.alias("metadata"),
    )
    view_type = "struct<numbers: array<float>, tokens: array<int>>"
    schema = f"doc_id bigint, family bigint, content {view_type}, metadata {view_type}"
    return inputs.filter("doc_id IS NOT NULL").mapInArrow(
        _extract_content_features, schema
    )


def _extract_content_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_classes = len(_BYTE_CLASSES) + 1
    for batch in w.rebatch_by_size(batches):
        (data, offsets), words = w.to_utf8_buffer(batch["text"]), w.split_words(
            batch["text"], w.SPLIT_ON_PUNCTUATION
        )
        bins = w.parent_indices(offsets) * n_classes + np.frombuffer(
            data.translate(_BYTE_CLASS_TABLE), np.uint8
        )
        freqs = np.bincount(bins, minlength=len(batch) * n_classes).reshape(
            -1, n_classes
        ).T / np.maximum(np.diff(offsets), 1)
        tokens, token_offsets = w.shingle_sets(words, 1)
        word_counts, lengths = (
            np.maximum(np.diff(words.bounds), 1),
            words.ends - words.starts,
        )
        repeats_previous = np.append(False, words.hashes[1:] == words.hashes[:-1])[
            : len(lengths)
        ]
        repeats_previous[words.bounds[words.bounds < len(lengths)]] = False
        word_features = lengths, lengths < 4, repeats_previous
        means = [
            w.reduce_lists(np.add, values.astype(np.int64), words.bounds) / word_counts
            for values in word_features
        ]
        numbers = np.stack(
            [
                *np.sqrt([*freqs, *means]),
                np.diff(token_offsets) / word_counts,
                np.log(word_counts),
            ],
            axis=1,
        )
        content = {
            "numbers": w.to_list_array(
                numbers.astype(np.float32).ravel(),
                np.arange(len(batch) + 1) * numbers.shape[1],
            ),
            "tokens": w.to_list_array(
                (tokens >> (64 - _TOKEN_BITS)).astype(np.int32), token_offsets
            ),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "family": w.reduce_lists(
                    np.minimum, w.pattern_hashes(words, range(5)), words.bounds
                ).view(np.int64),
                "content": pa.record_batch(content).to_struct_array(),
                "metadata": batch["metadata"],
            }
        )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = TARGETS,
    turns: int = 3,
    confidence: float = 0.95,
    max_labelled: int = MAX_LABELLED,
    max_exchanged: int = MAX_PSEUDO_LABELS,
) -> dict[str, CoTrainedModel]:
    """Train a model for each 0/1 ``targets`` column of ``labels`` on the materialized output of :func:`extract_features`.

    Training uses at most ``max_labelled`` labelled documents, one per ``family``, with a third held out for validation.
    In each round, both views score all unlabelled documents and exchange up to ``max_exchanged`` pseudo-labels with a
    probability of at least ``confidence``. A view rejects an update that raises its validation loss beyond a tolerance.

    Null labels are ignored. If a document has several labels, the maximum is used.
    """
    labels = labels.groupBy("doc_id").agg(
        *(F.max(F.col(name).cast("double")).alias(name) for name in targets)
    )
    labelled = features.select("doc_id", "family").join(
        labels.filter(F.coalesce(*targets).isNotNull()), "doc_id"
    )
    sample = _collect_sample(features, _sample_per_key(labelled, [], max_labelled, 0))
    is_validation = sample["family"].to_numpy() % 3 == 0
    train_sets, val_sets, models = {}, {}, {}
    for target in targets:
        examples = sample.select([*VIEWS, target]).rename_columns({target: "label"})
        train_set, val_sets[target] = (
            examples.filter(~is_validation).drop_null(),
            examples.filter(is_validation).drop_null(),
        )
        train_sets |= {(target, view): train_set for view in VIEWS}
        classifiers = {
            view: fit_classifier(train_set, val_sets[target], view) for view in VIEWS
        }
        models[target] = CoTrainedModel(
            classifiers, prior_logit(examples.drop_null()), dict.fromkeys(VIEWS, 0)
        )

    for iteration in range(1, turns + 1):
        candidates = _select_pseudo_labels(features, models, confidence).join(
            labels, "doc_id", "left"
        )
        true_label = F.coalesce(
            *(F.when(F.col("target") == name, F.col(name)) for name in targets)
        )
        unlabelled = candidates.filter(true_label.isNull()).drop(*targets)
        pseudo_labelled = _collect_sample(
            features,
            _sample_per_key(
                unlabelled, ["target", "learner"], max_exchanged, iteration
            ),
        )
        for (target, view), current_set in train_sets.items():
            new_examples = pseudo_labelled.filter(
                (pc.field("target") == target) & (pc.field("learner") == view)
            )
            augmented_set = pa.concat_tables(
                [
                    current_set,
                    new_examples.select(current_set.column_names).cast(
                        current_set.schema
                    ),
                ]
            )
            refitted = fit_classifier(augmented_set, val_sets[target], view)
            model = models[target]
            val_set = val_sets[target]
            if (
                log_loss(refitted, val_set, view)
                <= log_loss(model.views[view], val_set, view) + _LOSS_TOLERANCE
            ):
                train_sets[target, view], model.views[view] = augmented_set, refitted
                model.taught[view] += len(new_examples)
    return models


def _sample_per_key(
    df: DataFrame, keys: list[str], max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows per key, using partial aggregation to reduce the shuffle."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "family"), F.lit(max_rows))
    sampled_row = F.min_by(F.struct("*"), F.xxhash64(F.lit(seed), "doc_id"))
    return (
        df.groupBy(*keys, bucket)
        .agg(sampled_row.alias("row"))
        .select("row.*")
        .drop("family")
    )


def _collect_sample(features: DataFrame, sample: DataFrame) -> pa.Table:
    sampled_features = features.join(F.broadcast(sample), "doc_id").dropDuplicates(
        sample.columns
    )
    return sampled_features.toArrow().sort_by("doc_id")


def _select_pseudo_labels(
    features: DataFrame, models: dict[str, CoTrainedModel], confidence: float
) -> DataFrame:
    """Return each view's high-confidence predictions as pseudo-labels for the other view, named in ``learner``."""

    def predict_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, model in models.items():
                for teacher, learner in (VIEWS, VIEWS[::-1]):
                    probs = sigmoid(model.views[teacher].logits(batch[teacher]))
                    key_columns = {
                        "target": pa.repeat(target, len(batch)),
                        "learner": pa.repeat(learner, len(batch)),
                    }
                    candidates = {
                        "doc_id": batch["doc_id"],
                        "family": batch["family"],
                        **key_columns,
                        "label": probs.round(),
                    }
                    yield pa.record_batch(candidates).filter(
                        np.maximum(probs, 1 - probs) >= confidence
                    )

    return features.mapInArrow(
        predict_labels,
        "doc_id bigint, family bigint, target string, learner string, label double",
    )


@corpus.stored
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA_COLUMNS,
    **training,
) -> DataFrame:
    """Co-train on the ``quality`` and ``toxic`` columns of ``labels``, and score the full text of every row.

    ``quality_score`` is the probability of good quality, combining ``content_score`` and ``metadata_score``.
    ``toxic_score`` is the probability of toxicity. ``keep`` requires ``quality_score >= 0.5`` and
    ``toxic_score <= 0.5``, so every row is kept when there are no labels. Null text is treated as empty, and null
    metadata as a distinct value. Duplicate rows get identical results, and rows with a null id are dropped.
    """
    features = materialize(extract_features(docs, metadata))
    models = co_train(features, labels, **training)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = {
                f"{target}_score": model.probability(batch)
                for target, model in models.items()
            }
            view_scores = {
                f"{view}_score": sigmoid(
                    models["quality"].views[view].logits(batch[view])
                )
                for view in VIEWS
            }
            keep = (scores["quality_score"] >= 0.5) & (scores["toxic_score"] <= 0.5)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "keep": keep} | scores | view_scores
            )

    score_schema = ", ".join(f"{name}_score double" for name in (*TARGETS, *VIEWS))
    return features.mapInArrow(
        score_batches, f"doc_id bigint, keep boolean, {score_schema}"
    )


def drop_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``keep``, preserving all columns."""
    return corpus.filter_by_doc_ids(
        docs, score_quality(docs, labels, **options).filter("keep")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with classifiers co-trained on the labelled subset, and flag those to keep."""
    return score_quality(
        corpus.read(spark, data_dir, "documents"),
        corpus.read(spark, data_dir, "labels"),
    )
