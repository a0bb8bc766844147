"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel between two sentences is the sum of the subsequence kernel over their pairs of words, and Nyström
landmarks turn it into a few hundred features. The machine is trained on labelled sentences. Where a label
covers a longer text, the sentences of a clean text are clean, and those of a toxic text count as toxic if
they hold a cue: a word with a fragment that is far more common in toxic texts.

A sentence's margin is a sum over its words, so scoring evaluates the kernel once for each distinct word of a
task. A window slides over the whole text, and a logistic curve turns the margins in the worst one into the
text's score, so clean text beyond that window never dilutes a toxic passage. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, xxhash64

from ridemeter.llm.batches import expand_ranges, to_numpy_columns, iter_row_slices
from ridemeter.llm.classifiers import fit_logistic, fit_svm, logistic
from ridemeter.llm.columns import valid_utf8
from ridemeter.llm.cues import (
    flag_cue_words,
    flag_original_texts,
    count_document_frequencies,
)
from ridemeter.llm.sentences import Sentences, SentenceSplitter
from ridemeter.llm.string_kernel import LandmarkKernel
from ridemeter.llm.workers import MAX_BATCH_BYTES, configure_workers
from ridemeter.session import cached

# A task remembers the margins of at most this many words.
MARGIN_CACHE_SIZE = 1_000_000
# A plain insult adds about 2 to its sentence's margin, and a word that adds less than this is ignored.
MIN_WORD_MARGIN = 0.8
# A window holds the sentences that begin within this many words.
WINDOW_WORDS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """The bounds of the sample that is fitted on the machine that submits the job, and the model's size."""

    # The most texts, and bytes of them, that are sampled for each label.
    sample_texts: int = 3000
    sample_bytes: int = 5_000_000
    # The most sentences of each label that the machine is trained on.
    sentences: int = 6000
    # How many cues are added in disguise, drawn by how common they are.
    disguises: int = 1000
    landmarks: int = 384
    # The price of a sentence inside the margin.
    cost: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    kernel: LandmarkKernel
    landmark_weights: np.ndarray
    bias: float
    # The logistic curve's coefficients for the columns of ``_pool``.
    calibration: np.ndarray

    def scores(self, texts: pa.Array, memory: MarginCache | None = None) -> np.ndarray:
        split = SentenceSplitter(texts)
        by_word = (memory or MarginCache(self)).margins(split.vocabulary)
        pooled = np.vstack(
            [_pool_window_features(part, by_word, self.bias) for part in split.parts]
        )
        return logistic(pooled @ self.calibration)


class MarginCache:
    """Remembers the margins of words by their hashes, so that the kernel is evaluated only for new ones."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._hashes = np.zeros(0, np.int64)
        self._margins = np.zeros(0)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        if len(self._hashes) > MARGIN_CACHE_SIZE:
            self._hashes, self._margins = self._hashes[:0], self._margins[:0]
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        order = hashes.argsort()
        places = self._hashes.searchsorted(hashes[order])
        is_new = places == self._hashes.searchsorted(hashes[order], "right")
        new, places = order[is_new], places[is_new]
        computed = _word_margins(
            self._model.kernel, self._model.landmark_weights, [words[n] for n in new]
        )
        self._hashes = np.insert(self._hashes, places, hashes[new])
        self._margins = np.insert(self._margins, places, computed)
        return self._margins[self._hashes.searchsorted(hashes)]


def _word_margins(
    kernel: LandmarkKernel, weights: np.ndarray, words: Sequence[str]
) -> np.ndarray:
    """What each word adds to its sentence's margin. Faint words add nothing, however often they repeat."""
    margins = np.concatenate([block @ weights for block in kernel.blocks(words)])
    return margins * (margins >= MIN_WORD_MARGIN)


def _max_window_sums(sentences: Sentences, excess: np.ndarray) -> np.ndarray:
    """For each text, the largest sum of its sentences' ``excess`` in any window."""
    suspect = np.flatnonzero(excess)
    owners = sentences.texts()[suspect]
    # Texts are set a window apart, so that no window reaches from one into the next.
    places = sentences.sentence_offsets[suspect] + owners * WINDOW_WORDS
    bounds = np.column_stack(
        [np.arange(len(places)), places.searchsorted(places + WINDOW_WORDS)]
    )
    sums = np.add.reduceat(np.append(excess[suspect], 0), bounds.ravel())[::2]
    worst = np.zeros(len(sentences.text_offsets) - 1)
    np.maximum.at(worst, owners, sums)
    return worst


def _pool_window_features(
    sentences: Sentences, by_word: np.ndarray, bias: float
) -> np.ndarray:
    """For each text's worst window: one, and the amount and density of margins near or past the boundary."""
    excess = np.maximum(sentences.reduce(np.add, by_word) + min(bias + 0.5, 0), 0)
    n_words = np.diff(sentences.sentence_offsets[sentences.text_offsets])
    amount = _max_window_sums(sentences, excess)
    density = 100 * amount / (np.minimum(n_words, WINDOW_WORDS) + 50)
    return np.column_stack([np.ones(len(n_words)), np.log1p(amount), np.sqrt(density)])


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Where the largest positive values are."""
    order = np.argsort(-values, kind="stable")[:count]
    return order[values[order] > 0]


def _compute_kernel_matrix(
    kernel: LandmarkKernel,
    vocabulary: Sequence[str],
    sentences: Sentences,
    chosen: np.ndarray,
) -> np.ndarray:
    """The kernel between each chosen sentence and each landmark."""
    starts = sentences.sentence_offsets[chosen]
    lengths = np.diff(sentences.sentence_offsets)[chosen]
    words = sentences.words[expand_ranges(starts, lengths)]
    order = np.argsort(words, kind="stable")
    distinct, places = np.unique(words[order], return_inverse=True)
    owners = np.repeat(np.arange(len(chosen)), lengths)[order]
    rows = np.zeros((len(chosen), len(kernel.landmarks)))
    done = 0
    for block in kernel.blocks([vocabulary[word] for word in distinct]):
        start, end = places.searchsorted([done, done + len(block)])
        for owner, place in zip(
            owners[start:end].tolist(), (places[start:end] - done).tolist()
        ):
            rows[owner] += block[place]
        done += len(block)
    return rows


def _sample_obfuscated_words(
    words: Sequence[str], frequencies: np.ndarray, count: int
) -> list[str]:
    """``count`` draws of the words by their frequencies, each with a letter inserted somewhere."""
    if not words:
        return []
    random = np.random.default_rng(0)
    drawn = [
        words[number]
        for number in random.choice(
            len(words), count, p=frequencies / frequencies.sum()
        )
    ]
    places = random.integers(1, [max(len(word), 2) for word in drawn])
    letters = random.choice(list(ascii_lowercase), count)
    return [
        word[:place] + letter + word[place:]
        for word, place, letter in zip(drawn, places, letters)
    ]


def _sample_sentences(
    sentences: Sentences,
    is_toxic: np.ndarray,
    is_clean: np.ndarray,
    likeness: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` toxic and clean sentences, by lot. Half of the clean ones are those most like a cue."""
    lots = np.random.default_rng(0).random(len(is_toxic))
    hardest = _top_positive_indices(
        is_clean * sentences.reduce(np.maximum, likeness), count // 2
    )
    return _top_positive_indices(is_toxic * lots, count), np.union1d(
        hardest, _top_positive_indices(is_clean * lots, count // 2)
    )


def _fit_kernel_svm(
    kernel: LandmarkKernel, toxic_rows: np.ndarray, clean_rows: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """The weight of each landmark and the bias, from the kernel rows of toxic and of clean sentences."""
    nystrom = kernel.nystrom_map()
    signs = np.repeat([1.0, -1.0], [len(toxic_rows), len(clean_rows)])
    features = np.column_stack(
        [np.vstack([toxic_rows @ nystrom, clean_rows @ nystrom]), np.ones(len(signs))]
    )
    *weights, bias = fit_svm(features, signs, cost)
    return nystrom @ weights, bias


def fit_sample(
    texts: pa.Array, toxic: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fits the model on UTF-8 texts with their labels, which are held in memory."""
    if not toxic.any() or toxic.all():
        log_odds = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
        return ToxicityModel(
            LandmarkKernel([]), np.zeros(0), -1.0, np.array([log_odds, 0, 0])
        )
    split = SentenceSplitter(texts)
    vocabulary = split.vocabulary
    sentences = Sentences.concatenate(split.parts)
    original = flag_original_texts(sentences)
    toxic_texts = original & toxic
    clean_texts = original & ~toxic
    in_toxic, in_clean = (
        count_document_frequencies(sentences, own, len(vocabulary))
        for own in (toxic_texts, clean_texts)
    )
    is_cue = flag_cue_words(vocabulary, in_toxic, in_clean)

    # The landmarks are the commonest cues, and the clean words that could most easily be taken for them.
    cues = _top_positive_indices(in_toxic * is_cue, training.landmarks // 2)
    cue_kernel = LandmarkKernel([vocabulary[word] for word in cues])
    likeness = np.concatenate(
        [block.max(axis=1, initial=0) for block in cue_kernel.blocks(vocabulary)]
    )
    lookalikes = _top_positive_indices(
        likeness * np.log1p(in_clean) * ~is_cue, training.landmarks - len(cues)
    )
    kernel = LandmarkKernel([vocabulary[word] for word in (*cues, *lookalikes)])

    owners = sentences.texts()
    has_cue = sentences.reduce(np.maximum, is_cue)
    chosen = _sample_sentences(
        sentences,
        toxic_texts[owners] & has_cue,
        clean_texts[owners],
        likeness,
        training.sentences,
    )
    toxic_rows, clean_rows = (
        _compute_kernel_matrix(kernel, vocabulary, sentences, own) for own in chosen
    )
    # Disguised cues are added as toxic sentences of one word, so that the boundary leaves room for them.
    disguised = _sample_obfuscated_words(
        cue_kernel.landmarks, in_toxic[cues], training.disguises
    )
    toxic_rows = np.vstack([toxic_rows, *kernel.blocks(disguised)])
    landmark_weights, bias = _fit_kernel_svm(
        kernel, toxic_rows, clean_rows, training.cost
    )

    pooled = _pool_window_features(
        sentences, _word_margins(kernel, landmark_weights, vocabulary), bias
    )
    return ToxicityModel(
        kernel, landmark_weights, bias, fit_logistic(pooled, toxic, original)
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """The first labelled texts in hashed order, as many as the bounds for each label allow."""
    known = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull()).select(
        "doc_id", col("toxic").cast("boolean"), xxhash64("doc_id").alias("lot")
    )
    toxic, clean = (
        known.filter(col("toxic") == label).orderBy("lot").limit(training.sample_texts)
        for label in (True, False)
    )
    drawn_ids = broadcast(toxic.union(clean))
    texts = docs.select("doc_id", valid_utf8("text").alias("text")).join(
        drawn_ids, "doc_id"
    )
    fitting = texts.withColumn("size", length("text")).filter(
        col("size") <= training.sample_bytes
    )
    with cached(fitting) as drawn:
        sizes = (
            drawn.groupBy("lot", "toxic")
            .agg(F.max("size").alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        lots, is_toxic, size = to_numpy_columns(sizes, "lot", "toxic", "size")
        within = lit(False)
        for label in (True, False):
            own = is_toxic == label
            if len(taken := lots[own][np.cumsum(size[own]) <= training.sample_bytes]):
                within |= (col("toxic") == label) & (col("lot") <= int(taken[-1]))
        sample = (
            drawn.filter(within)
            .groupBy("lot", "toxic")
            .agg(F.min("text").alias("text"))
            .toArrow()
        )
    return sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fits on a bounded sample of the ``docs`` (``doc_id``, ``text``) that ``labels`` marks ``toxic`` or not.

    A text may be one sentence or a whole document. Labels with a null are ignored, and a document counts
    once however often it or its label is listed. Without both labels, all texts get the same score.
    """
    sample = _sample_labelled_texts(docs, labels, training)
    return fit_sample(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), training
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score"
) -> DataFrame:
    """Adds each whole text's score, from 0 for clean to 1 for toxic.

    A null or empty text scores like one without any toxic sentence. Rows are independent, so repeated rows
    repeat and an empty table stays empty. Other columns pass through, null or not; one named ``into`` is
    replaced.
    """
    configure_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = MarginCache(shared.value)
        for texts in batches:
            for rows in iter_row_slices(texts, 2 * MAX_BATCH_BYTES):
                yield pa.array(shared.value.scores(texts[rows], memory))

    return docs.withColumn(into, toxicity(valid_utf8(text)))
