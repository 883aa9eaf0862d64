"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

Each text is split into fixed-size byte windows. Every window is classified, and the probabilities are averaged,
weighted by letter count. The score of a mixed-language text therefore approximates the share of its main language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.byte_network import PADDING, ByteNetwork, NetworkConfig, train
from marketbars.llm.documents import (
    Batches,
    as_bytes,
    lengths_to_offsets,
    enumerate_runs,
    map_texts,
    text_or_empty,
    select_texts,
)
from marketbars.llm.spreading import uniform

UNDETERMINED = "und"
LETTER = r"\p{L}"
DEFAULT_DESIGN = NetworkConfig()

_WINDOWS_PER_SAMPLED_ROW = 4


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` is in class index order; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    window: int
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        windows, window_offsets = self._windows(texts)
        maybe_letters = ((windows | 0x20) - np.uint8(ord("a")) < 26) | (
            windows >= 0x80
        ) & (windows != PADDING)
        scores = self.network.probabilities(windows) * maybe_letters.sum(
            axis=1, keepdims=True, dtype=float
        )
        scores = np.add.reduceat(scores, window_offsets)
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions, np.divide(
            scores.max(axis=1),
            scores.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letter,
        )

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split each text into one or more padded windows, and return them with each text's first window index."""
        data, offsets = as_bytes(texts)
        window_counts = np.maximum(-(-np.diff(offsets) // self.window), 1)
        text_indices, window_indices = enumerate_runs(window_counts)
        starts = offsets[text_indices] + window_indices * self.window
        windows = sliding_window_view(np.pad(data, (0, self.window)), self.window)[
            starts
        ]
        windows[
            np.arange(self.window) >= (offsets[text_indices + 1] - starts)[:, None]
        ] = PADDING
        return windows, lengths_to_offsets(window_counts)[:-1]


def _sample_windows(labelled: DataFrame, max_rows: int, window_size: int) -> DataFrame:
    """Sample up to ``max_rows`` texts, roughly balanced by ``lang``, and extract ``windows`` at random offsets."""
    valid_rows = labelled.select(text_or_empty(), F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    valid_rows = valid_rows.filter(F.col("text").rlike(LETTER))
    lang_counts = (
        valid_rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
        .toArrow()
    )
    broadcast_counts = F.broadcast(labelled.sparkSession.createDataFrame(lang_counts))
    with_sample_key = valid_rows.join(broadcast_counts, "lang").withColumn(
        "lot", uniform("text") * F.col("count")
    )
    max_start = F.greatest(F.octet_length("text") - window_size, F.lit(0))
    starts = (
        F.round(uniform("text", F.lit(n)) * max_start).cast("int")
        for n in range(_WINDOWS_PER_SAMPLED_ROW)
    )
    windows = F.array(
        *(
            F.substring(F.col("text").cast("binary"), start + 1, window_size)
            for start in starts
        )
    )
    sample = with_sample_key.filter(
        F.col("lot") < max_rows / max(len(lang_counts), 1)
    ).select("lot", "lang", windows.alias("windows"))
    return sample.distinct().orderBy("lot", "lang").limit(max_rows)


def train_language_model(
    labelled: DataFrame, max_rows: int = 8000, design: NetworkConfig = DEFAULT_DESIGN
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a sample of at most ``max_rows`` rows, with a few windows from each.

    Sampling is deterministic given the texts, so reruns produce the same model. Duplicate texts count once. Rows with
    a null ``lang`` or no letters are skipped; if no rows remain, the model has no languages.
    """
    sample = _sample_windows(labelled, max_rows, design.window).collect()
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel(languages, design.window, None)
    padded = b"".join(
        window.ljust(design.window, bytes([PADDING]))
        for row in sample
        for window in row.windows
    )
    labels = np.repeat(
        [languages.index(row.lang) for row in sample], _WINDOWS_PER_SAMPLED_ROW
    )
    network = train(
        np.frombuffer(padded, np.uint8).reshape(-1, design.window), labels, design
    )
    return LanguageModel(languages, design.window, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages. Ties
    go to the language that sorts first. Each input row produces one output row, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            languages, scores = model.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return map_texts(
        select_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )
