"""Score toxicity using a bidirectional GRU with attention over character and word features.

Each text is split into overlapping windows that cover all its words. Labels only indicate that some
part of a document is toxic, so the network trains on each document's highest-scoring window. A logistic
head then combines that score with a soft count of toxic windows, to distinguish abuse from an isolated
word in a long text.

Each word is represented by learned word and character n-gram embeddings, which generalize to unseen
suffixes and obfuscated spellings. These are combined with *evidence* features: log ratios of frequency
in toxic versus clean training documents. This makes a few hundred labels sufficient. Training uses
out-of-fold evidence, so the network learns how reliable it is on unseen documents.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, lit, octet_length, xxhash64

from cabtrace.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    split_points,
)
from cabtrace.llm.batches import (
    SLICE_BYTES,
    Columns,
    with_computed_columns,
    map_partitions,
    quoted,
)
from cabtrace.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from cabtrace.llm.text import TextBatch
from cabtrace.sources.scratch import materialize_keys, release
from cabtrace.sources.tables import create_df_from_columns

# Byte lengths of the word prefixes and sliding character n-grams used as features.
_PREFIXES, _GRAMS = (3, 4, 5, 6, 7, 8), (4, 7)
_EVIDENCE_SLOTS, _EMBEDDING_SLOTS = 2**21, 2**12
_EMBEDDING_SIZE = 4
# Four evidence features, two embeddings and a bias term.
_NUM_FEATURES = 4 + 2 * _EMBEDDING_SIZE + 1
_WORD_EMBEDDING = slice(4, 4 + _EMBEDDING_SIZE)
_GRAM_EMBEDDING = slice(4 + _EMBEDDING_SIZE, -1)
_TABLES = ("words", "grams")
_PRIOR_DOCUMENTS = 4
# Label smoothing, to prevent overconfidence on small training sets.
_DOUBT = 0.02
_HEAD_PENALTY = 0.1
_WINDOWS_PER_PASS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and model hyperparameters.

    Texts are sampled by hash, up to ``max_documents`` texts and ``max_bytes`` total bytes per label.
    The single training task receives only this sample.
    """

    max_documents: int = 4000
    max_bytes: int = 2**24
    window_words: int = 32
    stride_words: int = 24
    hidden: int = 16
    steps: int = 200
    batch_per_label: int = 16
    learning_rate: float = 0.02
    embedding_pace: float = 0.03
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class _Words:
    """Dictionary-encoded words of a text batch, with feature hash slots for each distinct word and its n-grams."""

    codes: np.ndarray
    bounds: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Words":
        texts = TextBatch(column, fold_case=True)
        encoded = texts.values(texts.words).dictionary_encode()
        vocab = TextBatch(encoded.dictionary)
        starts = vocab.bounds[:-1]
        lengths = np.diff(vocab.bounds)
        # Lengths include the trailing line feed, which acts as an end-of-word marker in the n-grams.
        positions = ranges(starts, np.maximum(lengths - min(_GRAMS), 0) + 1)
        word_indices = np.searchsorted(starts, positions, "right") - 1
        remaining_bytes = (starts + lengths)[word_indices] - positions
        ngram_offsets = lengths_to_offsets(
            len(_PREFIXES)
            + len(_GRAMS) * np.bincount(word_indices, minlength=len(starts))
        )
        ngrams = np.empty(ngram_offsets[-1], np.uint64)
        for i, size in enumerate(_PREFIXES):
            ngrams[ngram_offsets[:-1] + i] = ~vocab.read(
                starts, np.minimum(lengths, size)
            )
        ngram_starts = (
            ngram_offsets[word_indices]
            + len(_PREFIXES)
            + len(_GRAMS) * (positions - starts[word_indices])
        )
        for i, size in enumerate(_GRAMS):
            ngrams[ngram_starts + i] = vocab.read(
                positions, np.minimum(remaining_bytes, size)
            )
        word_slots = _slots(vocab.hashes(starts, starts + lengths) + GOLDEN_GAMMA)
        return cls(
            encoded.indices.to_numpy(),
            texts.words.bounds,
            word_slots,
            _slots(ngrams),
            ngram_offsets,
        )

    def slots_by_text(self) -> np.ndarray:
        """Return the hash slots of all texts, deduplicated within each text."""
        text_word_pairs = _distinct(
            offsets_to_segment_ids(self.bounds) << 32 | self.codes
        )
        text_indices = text_word_pairs >> 32
        word_codes = text_word_pairs & 0xFFFFFFFF
        ngram_counts = np.diff(self.gram_bounds)[word_codes]
        text_ngram_pairs = (
            np.repeat(text_indices << 32, ngram_counts)
            | self.gram_slots[ranges(self.gram_bounds[word_codes], ngram_counts)]
        )
        return (
            _distinct(
                np.concatenate(
                    [text_ngram_pairs, text_indices << 32 | self.word_slots[word_codes]]
                )
            )
            & 0xFFFFFFFF
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its evidence table. Takes a few megabytes regardless of corpus size."""

    weights: Weights
    evidence: np.ndarray
    window_words: int
    stride_words: int
    head: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.summaries(column, self.evidence) @ self.head)

    def summaries(self, column: pa.Array, evidence: np.ndarray) -> np.ndarray:
        """Return head features per text: max window logit, scaled soft count and fraction of toxic windows, and bias."""
        words = _Words.of(column)
        windows, offsets = self.windows(words)
        logits = self.logits(self.vectors(words, evidence), windows).astype(np.float64)
        soft_counts = np.add.reduceat(sigmoid(logits) ** 4, offsets[:-1])
        max_logits = np.maximum.reduceat(logits, offsets[:-1])
        toxic_fractions = soft_counts / np.diff(offsets)
        return np.column_stack(
            [
                max_logits,
                np.log1p(soft_counts),
                np.sqrt(toxic_fractions),
                np.ones(len(soft_counts)),
            ]
        )

    def vectors(self, words: _Words, evidence: np.ndarray) -> np.ndarray:
        """Build a feature matrix with one column per distinct word and a final padding column."""
        vectors = np.zeros((_NUM_FEATURES, len(words.word_slots) + 1), np.float32)
        vectors[-1] = 1
        features = vectors[:, :-1]
        ngram_starts = words.gram_bounds[:-1]
        ngram_counts = np.diff(words.gram_bounds)
        ngram_evidence = evidence[words.gram_slots].astype(np.float32)
        features[0] = evidence[words.word_slots]
        features[1] = np.max(
            [ngram_evidence[ngram_starts + i] for i in range(len(_PREFIXES))], axis=0
        )
        features[2], features[3] = (
            np.maximum.reduceat(ngram_evidence, ngram_starts),
            np.add.reduceat(ngram_evidence, ngram_starts) / ngram_counts,
        )
        features[_WORD_EMBEDDING] = self.weights["words"][
            :, words.word_slots % _EMBEDDING_SLOTS
        ]
        embedding_indices = words.gram_slots % _EMBEDDING_SLOTS
        features[_GRAM_EMBEDDING] = [
            np.add.reduceat(row[embedding_indices], ngram_starts) / ngram_counts
            for row in self.weights["grams"]
        ]
        return vectors

    def windows(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Return one column of word codes per window, padded with -1, and per-text window offsets."""
        max_starts = np.maximum(np.diff(words.bounds) - self.window_words, 0)
        offsets = lengths_to_offsets(-(-max_starts // self.stride_words) + 1)
        text_indices = offsets_to_segment_ids(offsets)
        starts = np.minimum(
            (np.arange(len(text_indices)) - offsets[text_indices]) * self.stride_words,
            max_starts[text_indices],
        )
        positions = (
            words.bounds[text_indices] + starts + np.arange(self.window_words)[:, None]
        )
        return (
            np.append(words.codes, -1)[
                np.where(positions < words.bounds[text_indices + 1], positions, -1)
            ],
            offsets,
        )

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_PASS), axis=1
        )
        return np.concatenate(
            [
                ForwardPass(self.weights, vectors[:, batch].swapaxes(0, 1)).logits
                for batch in batches
            ]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``doc_id`` is labeled 0 or 1 in ``labels``.

    Other labels, null ids and null texts are ignored. Identical texts are deduplicated and treated as toxic
    if any copy is labeled toxic. If either class is missing, every text scores the smoothed toxic class prior.
    """
    label = quoted(label_col).cast("int")
    text_bytes = octet_length("text")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    texts = docs.select(
        "doc_id", "text", xxhash64(lit(config.seed), "text").alias("draw")
    )
    doc_sizes = texts.filter(text_bytes <= config.max_bytes).select(
        "doc_id", "draw", text_bytes.alias("size")
    )
    candidates = (
        doc_sizes.join(valid_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("label").alias("label"))
    )
    candidates = materialize_keys(candidates, "labelled")
    class_counts = dict(candidates.groupBy("label").count().collect())
    labels_by_hash = {}
    for label_value in (0, 1):
        rows = (
            candidates.filter(col("label") == label_value)
            .orderBy("draw")
            .limit(config.max_documents)
            .collect()
        )
        within_budget = np.cumsum([row.size for row in rows]) <= config.max_bytes
        labels_by_hash |= {
            row.draw: label_value for row, fits in zip(rows, within_budget) if fits
        }
    release(candidates)

    sampled_hashes = broadcast(
        create_df_from_columns(docs.sparkSession, "draw bigint", list(labels_by_hash))
    )
    sample = (
        texts.join(sampled_hashes, "draw")
        .groupBy("draw")
        .agg(first("text").alias("text"))
    )
    toxic_hashes = [
        text_hash for text_hash, label_value in labels_by_hash.items() if label_value
    ]
    toxic_prior = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)
    return _fit_on_executor(sample, toxic_hashes, toxic_prior, config)


def _fit_on_executor(
    sample: DataFrame,
    toxic_hashes: list[int],
    toxic_prior: float,
    config: TrainingConfig,
) -> ToxicityModel:
    """Run `fit` on an executor so that the driver collects only the model, not the sample."""

    def train(batches: Iterable[pa.RecordBatch]) -> ToxicityModel:
        schema = pa.schema({"draw": pa.int64(), "text": pa.string()})
        table = pa.Table.from_batches(
            (batch.cast(schema) for batch in batches), schema
        ).sort_by("draw")
        is_toxic = np.isin(table["draw"].to_numpy(), toxic_hashes)
        examples = [
            table["text"].filter(mask).combine_chunks()
            for mask in (~is_toxic, is_toxic)
        ]
        del table
        return fit(*examples, toxic_prior, config)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        yield [[pickle.dumps(train(batches))]]

    model_rows = map_partitions(
        sample.repartition(1), train_partition, "model binary"
    ).collect()
    # Spark launches no task for an empty sample.
    return pickle.loads(model_rows[0].model) if model_rows else train([])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Scoring uses only the text, without truncation. Null or empty text is scored as one window of padding.
    Rows are scored independently, regardless of id. Output columns replace ``carry`` columns of the same name.
    Memory use is proportional to a text's word count. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.scores(texts)
        return scores, scores >= threshold

    return with_computed_columns(
        docs, [quoted(text_col)], score_batch, "score double, predicted int", carry
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    text_col = aliases[[name.lower() for name in docs.columns].index("text")]
    scored = score_toxicity(docs.toDF(*aliases), model, threshold, text_col, aliases)
    return scored.filter("predicted = 0").select(*aliases).toDF(*docs.columns)


def fit(
    clean: pa.Array,
    toxic: pa.Array,
    toxic_prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on class-balanced batches, then adjust the intercept for the true class prior."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(_NUM_FEATURES, config.hidden, rng)
    weights |= {
        name: np.zeros((_EMBEDDING_SIZE, _EMBEDDING_SLOTS), np.float32)
        for name in _TABLES
    }
    num_folds = max(1, min(config.folds, len(clean), len(toxic)))
    folds = [
        [texts.take(np.arange(i, len(texts), num_folds)) for texts in (clean, toxic)]
        for i in range(num_folds)
    ]
    fold_slot_counts = [np.stack([*map(_count_slots, fold)]) for fold in folds]
    slot_counts = sum(fold_slot_counts)
    class_counts = np.array([len(clean), len(toxic)])
    prior_head = np.array([0, 0, 0, np.log(toxic_prior / (1 - toxic_prior))])
    evidence = _smoothed_log_ratios(slot_counts, class_counts)
    model = ToxicityModel(
        weights, evidence, config.window_words, config.stride_words, prior_head
    )
    if not class_counts.all():
        return model

    out_of_fold_evidence = [
        _smoothed_log_ratios(slot_counts - counts, class_counts - [*map(len, fold)])
        for counts, fold in zip(fold_slot_counts, folds)
    ]
    lr_multipliers = dict.fromkeys(weights, 1.0) | dict.fromkeys(
        _TABLES, config.embedding_pace
    )
    optimizer = Adam(weights)
    for step, fold, evidence_table in zip(
        range(config.steps), cycle(folds), cycle(out_of_fold_evidence)
    ):
        batch = [
            texts.take(rng.integers(len(texts), size=config.batch_per_label))
            for texts in fold
        ]
        gradients = _compute_gradients(
            model, _Words.of(pa.concat_arrays(batch)), evidence_table
        )
        learning_rate = config.learning_rate * min(1, 2 - 2 * step / config.steps)
        optimizer.step(
            gradients,
            {
                name: learning_rate * multiplier
                for name, multiplier in lr_multipliers.items()
            },
        )

    def compute_head_features(label: int) -> np.ndarray:
        chunks = (
            (chunk, evidence_table)
            for fold, evidence_table in zip(folds, out_of_fold_evidence)
            for chunk in _split_into_batches(fold[label])
        )
        return np.vstack(
            [model.summaries(chunk, evidence_table) for chunk, evidence_table in chunks]
        )

    return replace(
        model,
        head=prior_head + _fit_head(compute_head_features(0), compute_head_features(1)),
    )


def _compute_gradients(
    model: ToxicityModel, words: _Words, evidence: np.ndarray
) -> Weights:
    """Compute log loss gradients on each text's highest-scoring window.

    The first half of the texts must be clean and the second half toxic.
    """
    vectors, (windows, offsets) = model.vectors(words, evidence), model.windows(words)
    logits = model.logits(vectors, windows)
    top_windows = windows[
        :, [start + logits[start:end].argmax() for start, end in pairwise(offsets)]
    ]
    targets = np.repeat(np.float32([_DOUBT, 1 - _DOUBT]), top_windows.shape[1] // 2)
    forward_pass = ForwardPass(
        model.weights, vectors[:, top_windows].swapaxes(0, 1), training=True
    )
    gradients, input_grads = forward_pass.gradients(
        (sigmoid(forward_pass.logits) - targets) / len(targets)
    )

    gradients |= {name: np.zeros_like(model.weights[name]) for name in _TABLES}
    word_codes = top_windows[top_windows >= 0]
    vector_grads = input_grads.swapaxes(1, 2)[top_windows >= 0]
    ngram_counts = np.diff(words.gram_bounds)[word_codes]
    ngram_slots = words.gram_slots[ranges(words.gram_bounds[word_codes], ngram_counts)]
    ngram_grads = np.repeat(
        vector_grads[:, _GRAM_EMBEDDING] / ngram_counts[:, None], ngram_counts, axis=0
    )
    np.add.at(
        gradients["words"].T,
        words.word_slots[word_codes] % _EMBEDDING_SLOTS,
        vector_grads[:, _WORD_EMBEDDING],
    )
    np.add.at(gradients["grams"].T, ngram_slots % _EMBEDDING_SLOTS, ngram_grads)
    return gradients


def _fit_head(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method, with balanced class weights."""
    features = np.vstack([clean, toxic])
    targets = np.repeat([0, 1], [len(clean), len(toxic)])
    sample_weights = min(len(clean), len(toxic)) / np.bincount(targets)[targets]
    head = np.zeros(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ head)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + _HEAD_PENALTY * np.eye(len(head))
        head -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (probs - targets)) + _HEAD_PENALTY * head,
        )
    return head


def _split_into_batches(texts: pa.Array) -> list[pa.Array]:
    offsets = split_points(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    return [texts[start:end] for start, end in pairwise(offsets)]


def _count_slots(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(_EVIDENCE_SLOTS, np.int32)
    for batch in _split_into_batches(texts):
        np.add.at(counts, _Words.of(batch).slots_by_text(), np.int32(1))
    return counts


def _smoothed_log_ratios(
    slot_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Compute each slot's log ratio of toxic to clean document frequency, shrinking rare slots toward 0."""
    clean_freq, toxic_freq = (
        counts.astype(np.float32) * np.float32(sum(class_counts) / max(1, num_docs))
        + _PRIOR_DOCUMENTS
        for counts, num_docs in zip(slot_counts, class_counts)
    )
    return (np.log(toxic_freq / clean_freq) / 2).astype(np.float16)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes).view(np.int64) & (_EVIDENCE_SLOTS - 1)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
