"""A text classifier that scores sliding windows of words and aggregates the top-k window scores.

Each word is represented by the sum of the hashed embeddings of the word and its character n-grams, so inflected
and misspelt forms share parameters. Windows are scored by the recurrent network in `recurrent`.
"""

import io
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nichemap.llm import arrays, recurrent
from nichemap.llm.texts import Texts

# Words are runs of letters, digits, non-ASCII characters and symbols commonly used to obfuscate letters.
_IS_WORD_BYTE = bytes(
    byte >= 0x80 or chr(byte).isalnum() or chr(byte) in "*$@" for byte in range(256)
)
_NGRAM_BYTES = (4, 5, 6)

_FEATURE_BLOCK_BYTES = 2**16
_WINDOWS_PER_BATCH = 512
_TEXTS_PER_BATCH = 48
_EASY_TEXT_ODDS = 0.05

# A text's logit is the sum of the non-negative (softplus) scores of its top-k windows, minus a fixed offset.
# One highly toxic passage can therefore flag a text of any length, while length alone cannot.
_TOP_K_WINDOWS = 4
_LOGIT_OFFSET = 5.0


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. `window` and `stride` are in words; words and n-grams share `features` hash buckets."""

    window: int = 24
    stride: int = 18
    features: int = 2**18
    embedding: int = 12
    hidden: int = 12
    epochs: int = 4
    steps_per_epoch: int = 40
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class _WindowedTexts:
    """Texts split into sliding windows of words, with hashed features for each distinct word."""

    def __init__(self, texts: Texts, settings: NetworkSettings):
        lowercased = Texts.of(
            pc.utf8_lower(
                arrays.to_binary_array(texts.offsets, texts.data).view(pa.string())
            )
        )
        words = lowercased.words(
            np.frombuffer(lowercased.data.tobytes().translate(_IS_WORD_BYTE), bool)
        )
        encoded_words = words.take(np.arange(len(words.starts))).dictionary_encode()
        self.word_offsets = words.offsets
        self.words = encoded_words.indices.to_numpy()
        self._feature_offsets, self._features = _features(
            encoded_words.dictionary, settings.features
        )

        word_counts = words.counts()
        self._window = settings.window
        max_starts = np.maximum(word_counts - settings.window, 0)
        window_counts = (-(-max_starts // settings.stride) + 1) * (word_counts > 0)
        rows, positions = arrays.enumerate_runs(window_counts)
        self.window_offsets = arrays.counts_to_offsets(window_counts)
        self._starts = words.offsets[rows] + np.minimum(
            positions * settings.stride, max_starts[rows]
        )
        self._lengths = np.minimum(word_counts, settings.window)[rows]

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and a mask of non-padding positions, both shaped [step, window]."""
        steps = np.arange(self._window)[:, None]
        mask = steps < self._lengths[indices]
        return self.words[self._starts[indices] + steps * mask], mask

    def worst_windows(self, window_scores: np.ndarray) -> np.ndarray:
        """Return the indices of the top-k windows by score for each text, padded with -1."""
        rows, ranks = arrays.enumerate_runs(np.diff(self.window_offsets))
        top_windows = np.full((len(self.window_offsets) - 1, _TOP_K_WINDOWS), -1)
        in_top_k = ranks < _TOP_K_WINDOWS
        top_windows[rows[in_top_k], ranks[in_top_k]] = np.lexsort(
            (-window_scores, rows)
        )[in_top_k]
        return top_windows

    def features(
        self, word_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and feature ids for `word_ids`, or for the whole vocabulary if None."""
        if word_ids is None:
            return self._feature_offsets, self._features
        counts = self._feature_offsets[word_ids + 1] - self._feature_offsets[word_ids]
        runs, positions = arrays.enumerate_runs(counts)
        return (
            arrays.counts_to_offsets(counts),
            self._features[self._feature_offsets[word_ids][runs] + positions],
        )


def _features(
    vocabulary: pa.BinaryArray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add boundary markers to each word, then hash it into one whole-word feature and one feature per n-gram."""
    marked_words = Texts.of(pc.binary_join_element_wise(b"<", vocabulary, b">", b""))
    blocks = [block for _, block in marked_words.blocks(_FEATURE_BLOCK_BYTES)] or [
        marked_words
    ]
    counts, features = zip(*(_block_features(block, num_features) for block in blocks))
    return arrays.counts_to_offsets(np.concatenate(counts)), np.concatenate(
        features, dtype=np.int64
    )


def _block_features(block: Texts, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    bytes_left = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(
        len(block.data)
    )
    hashes = np.zeros((len(block.data), len(_NGRAM_BYTES) + 1), np.uint32)
    mask = np.zeros(hashes.shape, bool)
    for column, width in enumerate(_NGRAM_BYTES):
        ngram_hashes = arrays.rolling_hashes(block.data, width)
        hashes[: len(ngram_hashes), column], mask[:, column] = (
            ngram_hashes >> 32,
            bytes_left >= width,
        )
    whole_words = block.words(np.ones(len(block.data), bool))
    hashes[whole_words.starts, -1], mask[whole_words.starts, -1] = (
        whole_words.hashes() >> 32,
        True,
    )
    counts = 1 + sum(
        np.maximum(np.diff(block.offsets) - width + 1, 0) for width in _NGRAM_BYTES
    )
    return counts, hashes[mask] % np.uint32(num_features)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, holding embeddings shaped [component, feature] and the network weights."""

    settings: NetworkSettings
    embeddings: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words get the minimum score."""
        windowed = _WindowedTexts(texts, self.settings)
        logits = self._window_logits(windowed)
        return _text_scores(np.append(logits, -np.inf)[windowed.worst_windows(logits)])

    def to_bytes(self) -> bytes:
        """Serialize the model in .npz format."""
        buffer = io.BytesIO()
        settings = json.dumps(asdict(self.settings))
        np.savez_compressed(
            buffer, settings=settings, embeddings=self.embeddings, **self.weights
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "ToxicityModel":
        """Deserialize a model written by `to_bytes`."""
        state = dict(np.load(io.BytesIO(content)))
        return cls(
            NetworkSettings(**json.loads(state.pop("settings").item())),
            state.pop("embeddings"),
            state,
        )

    @classmethod
    def fit(
        cls, texts: Texts, is_toxic: np.ndarray, settings: NetworkSettings
    ) -> "ToxicityModel":
        """Train on document-level labels, which do not identify the toxic span.

        Only a text's top-k windows receive gradients. Each epoch selects them for every text, then trains on
        them in class-balanced batches. Lower-ranked windows of toxic texts are randomly dropped, so the model
        learns to flag a single toxic passage. Clean texts with high scores (hard negatives) are sampled more often.

        If either class has no text containing words, training is skipped and the returned model classifies
        no text as toxic.
        """
        rng = np.random.default_rng(settings.seed)
        weights = recurrent.init_weights(settings.embedding, settings.hidden, rng)
        model = cls(
            settings,
            np.zeros((settings.embedding, settings.features), np.float32),
            weights,
        )
        windowed = _WindowedTexts(texts, settings)
        has_words = np.diff(windowed.window_offsets) > 0
        class_rows = np.flatnonzero(has_words & ~is_toxic), np.flatnonzero(
            has_words & is_toxic
        )
        if not all(map(len, class_rows)):
            return model

        model.embeddings[0] = _feature_log_ratios(
            windowed, class_rows, settings.features
        )
        optimiser = recurrent.Adam(weights)
        for epoch in range(settings.epochs):
            window_scores = (
                model._window_logits(windowed)
                if epoch
                else model._window_evidence(windowed)
            )
            top_windows = windowed.worst_windows(window_scores)
            sampling_weights = (
                _text_scores(
                    np.append(window_scores, -np.inf)[top_windows[class_rows[0]]]
                )
                + _EASY_TEXT_ODDS
            )
            for _ in range(settings.steps_per_epoch):
                negatives = rng.choice(
                    class_rows[0],
                    _TEXTS_PER_BATCH // 2,
                    p=sampling_weights / sampling_weights.sum(),
                )
                batch = np.concatenate(
                    [negatives, rng.choice(class_rows[1], _TEXTS_PER_BATCH // 2)]
                )
                drop_mask = np.arange(_TOP_K_WINDOWS) > rng.integers(
                    _TOP_K_WINDOWS, size=(len(batch), 1)
                )
                batch_windows = np.where(
                    drop_mask & is_toxic[batch, None], -1, top_windows[batch]
                )
                model._learn(
                    windowed,
                    batch_windows,
                    is_toxic[batch],
                    optimiser,
                    1 - epoch / settings.epochs,
                )
        return model

    def _embed(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.add.reduceat(row.take(features), offsets[:-1])
                for row in self.embeddings
            ],
            axis=1,
        )

    def _window_logits(self, windowed: _WindowedTexts) -> np.ndarray:
        vectors = self._embed(*windowed.features())
        logits = np.empty(windowed.window_offsets[-1], np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            word_ids, mask = windowed.windows(batch)
            logits[batch] = recurrent.run(
                self.weights, vectors.take(word_ids, axis=0).mT, mask
            ).logits
        return logits

    def _window_evidence(self, windowed: _WindowedTexts) -> np.ndarray:
        word_ids, mask = windowed.windows(slice(None))
        return (self._embed(*windowed.features())[word_ids, 0] * mask).sum(axis=0)

    def _learn(
        self,
        windowed: _WindowedTexts,
        windows: np.ndarray,
        is_toxic: np.ndarray,
        optimiser: recurrent.Adam,
        pace: float,
    ) -> None:
        """Take one gradient step on the cross-entropy loss. Each row of `windows` holds one text's top-k windows."""
        word_ids, mask = windowed.windows(windows[windows >= 0])
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        offsets, features = windowed.features(unique_ids)
        vectors = self._embed(offsets, features)
        output = recurrent.run(self.weights, vectors[inverse].mT, mask, learning=True)
        logits = np.full(windows.shape, -np.inf, np.float32)
        logits[windows >= 0] = output.logits
        logit_grads = (
            (_text_scores(logits) - is_toxic)[:, None]
            * recurrent.sigmoid(logits)
            / len(windows)
        )
        weight_grads, input_grads = output.gradients(logit_grads[windows >= 0])
        optimiser.step(weight_grads, pace * self.settings.learning_rate)
        for row, component_grads in zip(self.embeddings, input_grads.swapaxes(0, 1)):
            update = (
                np.bincount(inverse.ravel(), component_grads.ravel())
                * -pace
                * self.settings.embedding_rate
            )
            np.add.at(
                row, features, np.repeat(update.astype(np.float32), np.diff(offsets))
            )


def _text_scores(top_logits: np.ndarray) -> np.ndarray:
    return recurrent.sigmoid(np.logaddexp(0, top_logits).sum(axis=1) - _LOGIT_OFFSET)


def _feature_log_ratios(
    windowed: _WindowedTexts,
    class_rows: tuple[np.ndarray, np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Score each feature's association with toxic texts, to initialize one embedding component.

    The score is the toxic-to-clean log ratio of per-text rates, minus two standard errors, minus 1, clipped at 0.
    Rates count every distinct word with the feature, which boosts features shared by related words; the standard
    error uses document frequency. With random initialization, the network would rarely select the one window
    in hundreds that explains the label.
    """
    word_counts, doc_counts = np.full((2, 2, num_features), 0.5)
    for label, rows in enumerate(class_rows):
        for row in rows:
            _, features = windowed.features(
                np.unique(windowed.words[slice(*windowed.word_offsets[row : row + 2])])
            )
            np.add.at(word_counts[label], features, 1.0)
            doc_counts[label, features] += 1
    log_ratio = np.log(
        word_counts[1] / word_counts[0] * len(class_rows[0]) / len(class_rows[1])
    )
    return np.maximum(log_ratio - 2 * np.sqrt((1 / doc_counts).sum(axis=0)) - 1, 0)
