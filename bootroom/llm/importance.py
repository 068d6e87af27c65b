"""Select documents that resemble a target sample, using importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one on the target and one on the whole raw corpus. A
document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.

The features are unigrams and bigrams of words and word shapes. A shape keeps a word's punctuation and
collapses runs of capitals, other letters and digits, so ``Hello,`` becomes ``Aa,``; a word that repeats
the previous one gets a special shape. Shapes let the models generalize to unseen words.

Every text is counted, but large groups of duplicates or near duplicates are downweighted. Otherwise
the raw model would overfit to their wording and reject them all, regardless of quality.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from bootroom.llm.arrays import from_binary, row_sums, mix64, to_binary
from bootroom.llm.batches import iter_chunks, map_chunks, map_partitions, to_utf8
from bootroom.llm.words import SHINGLE_WORDS, shingle_hashes, split_words
from bootroom.sources.scratch import materialize

BUCKETS = 1 << 14
NOMINAL_WORDS = 128
MAX_GROUP_FRACTION = 1e-4

_MINHASH_MULTIPLIERS = mix64(np.arange(1, 5)) | np.uint64(1)
_PRIOR_COUNT = 10
_LOG_SCALE = 1 << 24
_LOG_LIMIT = 20
_KEY_SCALE = 1 << 48
_LEAST_KEY = -(1 << 63)
_GREATEST_KEY = (1 << 63) - 1

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    _LETTERS + (string.ascii_uppercase + string.digits + string.whitespace).encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10 + b" " * len(string.whitespace),
)


def _shape_hashes(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    is_run_start = np.ones(len(char_classes) + 1, dtype=bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return split_words(
        to_binary(char_classes[run_starts], np.searchsorted(run_starts, offsets)),
        _SHAPES,
    ).hashes()


def _extract_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each word, per n-gram type, and each text's word offsets."""
    words = split_words(texts)

    def lag(hashes):
        shifted = np.append(np.uint64(0), hashes)
        shifted[words.bounds] = 0
        return shifted[:-1]

    word_hashes = words.hashes()
    shapes = np.where(
        word_hashes == lag(word_hashes), np.uint64(1), ~_shape_hashes(texts)
    )
    bigrams = [
        mix64(lag(hashes) * np.uint64(3) + hashes) for hashes in (word_hashes, shapes)
    ]
    return [
        ngrams.view(np.int64) & (BUCKETS - 1)
        for ngrams in (word_hashes, shapes, *bigrams)
    ], words.bounds


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Compute a short MinHash signature for each text with words: a row per hash function, a column per text."""
    hashes, offsets = shingle_hashes(texts, SHINGLE_WORDS)
    starts = offsets[:-1][np.diff(offsets) > 0]
    return np.stack(
        [
            np.minimum.reduceat(hashes * factor, starts)
            for factor in _MINHASH_MULTIPLIERS
        ]
    ).view(np.int64)


def _compute_duplicate_discounts(texts: DataFrame) -> dict[int, float]:
    """Map each frequent MinHash value to a factor that downweights the texts sharing it.

    The factor caps their effective count at ``MAX_GROUP_FRACTION`` of all texts, or at one if that is larger.
    At most ``1 / MAX_GROUP_FRACTION`` values per hash function can exceed the cap, regardless of table size.
    """
    max_group_size = max(texts.count() * MAX_GROUP_FRACTION, 1)
    minhashes = map_chunks(
        texts,
        lambda chunk: {"hash": _compute_minhashes(chunk["text"]).ravel()},
        "hash BIGINT",
    )
    frequent_hashes = (
        minhashes.groupBy("hash").count().filter(col("count") > max_group_size)
    )
    return {
        minhash: max_group_size / group_size
        for minhash, group_size in frequent_hashes.collect()
    }


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket, downweighting duplicates. Counts are pre-aggregated within each partition."""
    texts = docs.select(to_utf8().alias("text"))
    discounts = _compute_duplicate_discounts(texts)

    def count_chunk(chunk):
        features, offsets = _extract_features(chunk["text"])
        lengths = np.diff(offsets)
        doc_weights = [
            min(discounts.get(minhash, 1.0) for minhash in signature)
            for signature in _compute_minhashes(chunk["text"]).T.tolist()
        ]
        word_weights = np.repeat(doc_weights, lengths[lengths > 0])
        return sum(np.bincount(buckets, word_weights, BUCKETS) for buckets in features)

    def count_partition(batches):
        counts = sum(
            (count_chunk(chunk) for batch in batches for chunk in iter_chunks(batch)),
            np.zeros(BUCKETS),
        )
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(texts, count_partition, "bucket BIGINT, n DOUBLE")
    totals = np.zeros(BUCKETS)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log-likelihood ratios per bucket, stored in fixed point so that sums are deterministic."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, raw: DataFrame, target: DataFrame) -> "ImportanceModel":
        """Fit the model on every ``text`` of both tables. If either has no words, all texts get equal weight."""
        raw_counts = _bucket_counts(raw)
        target_counts = _bucket_counts(target)
        # Additive smoothing shrinks a bucket's ratio towards 1 when the target has few observations of it.
        expected = (
            raw_counts * (target_counts.sum() / raw_counts.sum())
            if raw_counts.any()
            else target_counts
        )
        log_ratios = np.log(
            (target_counts + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
        ).clip(-_LOG_LIMIT, _LOG_LIMIT)
        return cls(np.rint(log_ratios * _LOG_SCALE).astype(np.int64))

    def log_weight(self, text: Column | str = "text") -> Column:
        """Return a text's log weight, normalized to ``NOMINAL_WORDS`` to avoid length bias; null if it has no words."""

        def score_chunk(chunk):
            features, offsets = _extract_features(chunk["text"])
            sums = row_sums(
                sum(self.log_ratios[buckets] for buckets in features), offsets
            )
            lengths = np.diff(offsets)
            return pa.array(
                sums / np.maximum(lengths, 1) * (NOMINAL_WORDS / _LOG_SCALE),
                mask=lengths == 0,
            )

        @arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            weights = map(score_chunk, iter_chunks(pa.record_batch({"text": texts})))
            return pa.chunked_array(list(weights), pa.float64()).combine_chunks()

        return log_weight(to_utf8(text))


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    """Return the log weight plus Gumbel noise, in fixed point. Hash-based noise keeps task retries deterministic."""
    uniform = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long"), lit(seed)), 12) + 0.5
    ) / (1 << 52)
    return ((log_weight - log(-log(uniform))) * _KEY_SCALE).cast("long")


def _find_top_k_threshold(df: DataFrame, key: Column, k: int) -> int:
    """Find an inclusive threshold that selects only the k largest keys and their ties.

    Uses radix selection to avoid a global sort. Each of at most four passes counts keys by their next
    16 bits, among those that share the k-th key's prefix so far.
    """
    if k <= 0:
        return _GREATEST_KEY
    df = df.filter(key.isNotNull())
    for shift in (48, 32, 16, 0):
        for prefix, count in sorted(
            df.groupBy(shiftright(key, shift)).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        else:
            return _LEAST_KEY
        if count == k:
            break
        df = df.filter(shiftright(key, shift) == prefix)
    return prefix << shift


@dataclass(frozen=True)
class ResamplingResult:
    """A corpus sample: the model, the materialized ``weights(doc_id, log_weight)`` and the Gumbel key threshold."""

    model: ImportanceModel
    weights: DataFrame
    floor: int
    seed: int

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight`` and ``kept`` for each row of the corpus."""
        is_sampled = _gumbel_key(col("log_weight"), self.seed) >= self.floor
        return self.weights.withColumn("kept", coalesce(is_sampled, lit(False)))

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the corpus. Recomputing weights is cheaper than shuffling the documents."""
        return docs.filter(
            _gumbel_key(self.model.log_weight(), self.seed) >= self.floor
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_examples: int = 50_000,
    seed: int = 0,
) -> ResamplingResult:
    """Sample ``k`` rows of ``docs(doc_id, text)`` that resemble the targets in ``labels(doc_id, is_target)``.

    At most ``max_examples`` labels are used, selected by hash; the raw model and the sampling use all rows.
    By default ``k`` is the number of documents above the log weight that best separates target examples
    from the others. The model is biased towards its training texts, so a quarter of the targets is held out
    to choose that threshold. If either class is missing, or no threshold beats keeping everything, ``k``
    covers all documents.

    Null texts and texts without words have no weight and are never sampled. Labels containing a null are
    ignored, and an id is a target only if all its labels are true. Duplicate rows each count and share
    a key, so they are sampled together, even if that exceeds ``k``. Rows with a null id are scored normally.
    """
    deduped_labels = (
        labels.select("doc_id", "is_target")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("is_target").alias("is_target"))
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = materialize(
        sampled_labels.selectExpr(
            "*", "is_target AND pmod(xxhash64(doc_id), 4) > 0 AS fitted"
        ),
        "examples",
    )
    texts = docs.select("doc_id", "text")
    model = ImportanceModel.fit(
        texts, texts.join(broadcast(examples.filter("fitted")), "doc_id", "left_semi")
    )
    weights = materialize(
        texts.select("doc_id", model.log_weight().alias("log_weight")), "weights"
    )
    if k is None:
        k = _estimate_target_count(weights, examples)
    return ResamplingResult(
        model,
        weights,
        _find_top_k_threshold(weights, _gumbel_key(col("log_weight"), seed), k),
        seed,
    )


def _estimate_target_count(weights: DataFrame, examples: DataFrame) -> int:
    """Count the documents above the log weight that best separates targets from other examples.

    Only one weight and two flags per example are collected. Held-out targets are upweighted to represent all targets.
    """
    scored = weights.filter("log_weight IS NOT NULL")
    per_example = scored.join(broadcast(examples), "doc_id").groupBy(
        "doc_id", "is_target", "fitted"
    )
    rows = (
        per_example.agg(F.max("log_weight").alias("log_weight"))
        .drop("doc_id")
        .collect()
    )
    holdout = sorted(
        (row.log_weight, not row.is_target) for row in rows if not row.fitted
    )
    target_weight = sum(row.is_target for row in rows) / max(
        sum(not is_negative for _, is_negative in holdout), 1
    )
    gains = np.cumsum(
        [0, *(1 if is_negative else -target_weight for _, is_negative in holdout)]
    )
    best_split = gains.argmax()
    if 0 < best_split < len(holdout):
        scored = scored.filter(
            col("log_weight")
            >= (holdout[best_split - 1][0] + holdout[best_split][0]) / 2
        )
    return scored.count()
