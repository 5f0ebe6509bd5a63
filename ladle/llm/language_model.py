"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class), both with additive smoothing.
Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.

Every training word keeps its exact count and is clustered by its own contexts. Only
out-of-vocabulary (OOV) words are assigned a class by suffix. A bounded list of frequent words is
shipped to the tasks; the counts and classes of the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from ladle.llm import arrays
from ladle.llm.corpus import attach, make_chunked_arrow_udf, unused_column_name, store
from ladle.llm.word_classes import Bigrams, cluster_words
from ladle.llm.words import Words, tokenize_on_whitespace
from ladle.operators.joins import join_to_aggregate
from ladle.sources.scratch import release

SMOOTHING = 0.1

_END_TOKEN = b""
_MAX_FREQUENT_WORD_LENGTH = 64
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_listed bigint, log_counts double, path binary, "
    "others array<struct<word: binary, place: bigint>>"
)


@dataclass(frozen=True)
class FrequentWords:
    """The end token and the most frequent words, with their counts and classes."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``counts`` has each training ``word`` with its count ``n`` and ``class``."""

    counts: DataFrame
    frequent: FrequentWords
    ending_classes: np.ndarray
    class_bigrams: np.ndarray
    class_vocabulary: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_bigrams.sum())

    def unseen_classes(self, words: pa.Array) -> np.ndarray:
        """Return the suffix-based class each word falls back to if it is out of vocabulary."""
        return self.ending_classes[_bucket_by_suffix(words, len(self.ending_classes))]

    def log_steps(self) -> np.ndarray:
        """Return log10 of P(column class | row class) divided by the column's emission denominator.

        Each class reserves one smoothing pseudocount for unseen words.
        """
        transitions = self.class_bigrams + SMOOTHING
        emission_totals = self.class_bigrams.sum(axis=0) + SMOOTHING * (
            self.class_vocabulary + 1
        )
        return np.log10(
            transitions / transitions.sum(axis=1, keepdims=True) / emission_totals
        )


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    endings: int = 1024,
    listed_words: int = 1 << 17,
    tolerance: float = 5e-4,
) -> ClassModel:
    """Count and cluster all tokens in ``docs``, using every row and treating null texts as empty.

    OOV words are hashed into ``endings`` suffix buckets, each mapped to the class with the most
    training words in that bucket. Up to ``listed_words`` words of at most 64 bytes are shipped to
    the tasks. Clustering stops when a pass yields a relative perplexity drop below ``tolerance``.
    """
    if n_classes < 2 or endings < 1 or listed_words < 0:
        raise ValueError("needs 2 classes and 1 ending or more, and listed_words >= 0")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_text_batches(batches, 4 * arrays.CHUNK_BYTES):
            words, tokens, _ = _tokenize(chunk["text"])
            columns = {
                "word": words,
                "ending": _bucket_by_suffix(words, endings),
                "hash": _hashes(words),
            }
            yield pa.record_batch(columns | {"n": np.bincount(tokens)})

    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        count_words, "word binary, ending int, hash bigint, n bigint"
    )
    counts = store(
        partial_counts.groupBy("word", "ending", "hash").agg(F.sum("n").alias("n"))
    )
    n_words, n_tokens = counts.agg(count("*"), F.sum("n")).first()

    # Frequent words get small IDs, which pack well. Words with colliding hashes also get small
    # IDs so that they stay distinct. All other words use their hash as their ID.
    words, word_counts = _get_most_frequent_words(counts, listed_words)
    indexed_words = pa.concat_arrays([words, *_find_hash_collisions(counts).chunks])

    def get_word_ids(terms: pa.Array) -> np.ndarray:
        indices = _lookup_word_indices(terms, indexed_words)
        return np.where(indices >= 0, indices, _hashes(terms))

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms, tokens, _ = _tokenize(texts)
        return get_word_ids(terms), tokens

    bigrams = Bigrams(texts, encode_texts, n_words, n_tokens or 0)
    classes, class_bigrams = cluster_words(bigrams, n_classes, tolerance)
    word_id = make_chunked_arrow_udf(
        lambda terms: pa.array(get_word_ids(terms)), "bigint"
    )("word")
    clustered = store(
        counts.drop("hash").withColumn("number", word_id).join(classes, "number")
    )
    release(counts, classes)

    frequent_rows = (
        clustered.filter(col("number") < len(words)).select("number", "class").toArrow()
    )
    word_classes = np.zeros(len(words), np.min_scalar_type(n_classes))
    word_classes[frequent_rows["number"].to_numpy()] = frequent_rows["class"].to_numpy()
    suffix_counts = clustered.groupBy("ending", "class").count().toArrow()
    suffix_bucket, word_class, bucket_count = (
        column.to_numpy() for column in suffix_counts.columns
    )
    suffix_class_counts = np.zeros((endings, n_classes))
    suffix_class_counts[suffix_bucket, word_class] = bucket_count
    vocab_sizes = suffix_class_counts.sum(axis=0)
    # Resolve ties and empty suffix buckets in favour of the class with the larger vocabulary.
    suffix_classes = 1 + (suffix_class_counts + vocab_sizes / (n_words + 1))[
        :, 1:
    ].argmax(axis=1)
    frequent = FrequentWords(words, word_counts, word_classes)
    clustered = clustered.select("word", "n", "class")
    return ClassModel(clustered, frequent, suffix_classes, class_bigrams, vocab_sizes)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace each document's text with its scores. Null or empty texts have only the end token.

    ``n_known`` counts how many of the ``n_tokens`` tokens occur in the training texts. ``score``
    is the document's log10 probability, and ``perplexity`` is the inverse probability per token.
    ``base_score`` is a baseline: the log10 probability under a smoothed unigram model.
    """
    frequent = model.frequent
    suffix_classes = model.ending_classes
    log_weights = model.log_steps()
    n_classes = len(log_weights)
    class_dtype = frequent.classes.dtype

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        words, tokens, offsets = _tokenize(texts)
        indices = _lookup_word_indices(words, frequent.words)
        log_counts = np.where(
            indices >= 0, np.log10(frequent.counts[indices] + SMOOTHING), 0
        )
        oov_classes = suffix_classes[_bucket_by_suffix(words, len(suffix_classes))]
        classes = np.where(indices >= 0, frequent.classes[indices], oov_classes).astype(
            class_dtype
        )
        rare_indices = np.flatnonzero((indices < 0)[tokens])
        rare_offsets = np.searchsorted(rare_indices, offsets)
        positions = rare_indices - offsets[arrays.offsets_to_segment_ids(rare_offsets)]
        rare_tokens = arrays.struct_array(
            word=words.take(tokens[rare_indices]), place=positions
        )
        is_known = (indices >= 0) & (frequent.counts[indices] > 0)
        return arrays.struct_array(
            n_tokens=np.diff(offsets),
            n_listed=np.add.reduceat(is_known[tokens], offsets[:-1], dtype=np.int64),
            log_counts=np.add.reduceat(log_counts[tokens], offsets[:-1]),
            path=arrays.packed_array(classes[tokens], offsets),
            others=arrays.list_array(rare_tokens, rare_offsets),
        )

    def score_class_paths(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for paths, joined_classes in batches:
            for rows in arrays.chunk_slices(paths):
                path, offsets = arrays.packed_view(paths[rows], class_dtype)
                updates, update_offsets = arrays.list_view(joined_classes[rows])
                path, (positions, classes) = path.copy(), np.divmod(updates, n_classes)
                path[
                    offsets[arrays.offsets_to_segment_ids(update_offsets)] + positions
                ] = classes
                yield pa.array(
                    np.add.reduceat(log_weights[np.roll(path, 1), path], offsets[:-1])
                )

    row_id_col, partial_col, path_score_col = (
        unused_column_name(docs) + name for name in ("row", "listed", "steps")
    )
    partial_scores = make_chunked_arrow_udf(
        score_frequent_words, _PARTIAL_SCORES_SCHEMA, 2 * arrays.CHUNK_BYTES
    )("text")
    docs = docs.withColumn(partial_col, partial_scores).drop("text")
    docs = store(docs.withColumn(row_id_col, monotonically_increasing_id()))

    rare_words = docs.select(
        col(row_id_col).alias("row"), inline(f"{partial_col}.others")
    )
    log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
    aggregates = struct(
        count("n").alias("n_known"),
        F.sum(log_count).alias("log_counts"),
        collect_list(col("place") * n_classes + col("class")).alias("classes"),
    )
    grouped = join_to_aggregate(rare_words, model.counts, "word", "left").groupBy("row")
    docs = attach(
        docs, grouped.agg(aggregates.alias("score")), "score", row=col(row_id_col)
    )

    partial = col(partial_col)
    rare_scores = col("score")
    log_counts = partial["log_counts"] + coalesce(rare_scores["log_counts"], lit(0))
    unigram_total = model.n_tokens + SMOOTHING * (model.class_vocabulary.sum() + 1)
    path_score_udf = arrow_udf(score_class_paths, "double").asNondeterministic()
    docs = docs.withColumn(
        path_score_col, path_score_udf(partial["path"], rare_scores["classes"])
    )
    score = log_counts + col(path_score_col)
    return docs.withColumns(
        {
            "n_tokens": partial["n_tokens"],
            "n_known": partial["n_listed"] + coalesce(rare_scores["n_known"], lit(0)),
            "base_score": log_counts - partial["n_tokens"] * math.log10(unigram_total),
            "score": score,
            "perplexity": F.pow(10, -score / partial["n_tokens"]),
        }
    ).drop(row_id_col, partial_col, path_score_col)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, a flat array of indices into them, and each text's offsets."""
    words = tokenize_on_whitespace(texts)
    encoded = pc.dictionary_encode(words.spellings())
    tokens = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return (
        vocabulary,
        tokens.astype(np.intp),
        words.offsets + np.arange(len(words.offsets)),
    )


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's first index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word to a value larger than any vocabulary index."""
    data, offsets = arrays.byte_view(words)
    hashes = Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).hashes()
    return (hashes >> np.uint64(2)).astype(np.int64) | 1 << 62


def _find_hash_collisions(counts: DataFrame) -> pa.ChunkedArray:
    """Return the words whose hash collides with that of another word."""
    collisions = counts.groupBy("hash").count().filter("count > 1")
    words = (
        counts.join(collisions, "hash", "semi").select("word").toArrow().sort_by("word")
    )
    return words["word"].cast(pa.binary())


def _bucket_by_suffix(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash the last three bytes of each word into one of ``n_buckets`` buckets."""
    data, offsets = arrays.byte_view(words)
    data = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.uint64)
    for from_end in (1, 2, 3):
        byte_indices = np.where(
            np.diff(offsets) >= from_end, offsets[1:] - from_end, -1
        )
        suffixes = suffixes << np.uint64(8) | data[byte_indices]
    return (arrays.mix64(suffixes) % np.uint64(n_buckets)).astype(np.int32)


def _get_most_frequent_words(
    counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the end token, then up to ``limit`` words by descending frequency, with their counts.

    Words tied on count are either all included or all excluded.
    """
    words = counts.filter(length("word").between(1, _MAX_FREQUENT_WORD_LENGTH))
    histogram = words.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    top_words = words.filter(
        col("n") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    )
    top_words = top_words.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    n_texts = counts.filter(length("word") == 0).agg(F.sum("n")).first()[0] or 0
    vocabulary = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *top_words["word"].cast(pa.binary()).chunks]
    )
    return vocabulary, np.append(n_texts, top_words["n"].to_numpy())
