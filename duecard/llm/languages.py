"""Identifies the language of each text using a byte-level convolutional network trained on labelled texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecard.llm.arrays import sizes_to_offsets, struct_array
from duecard.llm.byte_network import PAD_BYTE, ByteNetwork, NetworkShape
from duecard.llm.fitting import balanced_sample
from duecard.llm.frames import apply_arrow_udf, sanitize_text, with_struct_fields

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"

# Lookup table of the bytes that can be part of a UTF-8 encoded letter.
_IS_LETTER_BYTE = np.array(
    [byte != PAD_BYTE and (byte >= 0x80 or chr(byte).isalpha()) for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` lists the labels in the network's class order."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return (lang_pred, score) for each text, averaging window probabilities weighted by letter byte count."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        if len(valid_indices) and self.languages:
            windows, window_counts = _split_into_windows(
                texts.take(valid_indices).cast(pa.binary()).to_pylist(),
                self.network.shape.window,
            )
            weights = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
            class_scores = np.add.reduceat(
                self.network.probabilities(windows) * weights,
                sizes_to_offsets(window_counts)[:-1],
            )
            class_ids[valid_indices], scores[valid_indices] = class_scores.argmax(
                axis=1
            ), class_scores.max(axis=1) / class_scores.sum(axis=1)
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=scores,
        )


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 8_000,
    windows_per_text: int = 8,
    shape: NetworkShape = NetworkShape(),
    steps: int = 400,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Samples at most `sample_size` texts, balanced across languages, and at most `windows_per_text` windows
    spaced evenly across each text. This bounds the data collected to the driver: 4 MB by default.
    Rows with no language label or no letters are dropped, and duplicate rows count once. If no rows
    remain, the model has no languages.
    """
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    text_bytes = F.col("text").cast("binary")
    stride = F.greatest(
        F.expr(f"int(octet_length(text) div {windows_per_text})"), F.lit(shape.window)
    )
    excerpt = F.concat(
        *(
            F.substring(text_bytes, stride * i + 1, shape.window)
            for i in range(windows_per_text)
        )
    )
    sample = balanced_sample(
        valid_docs.select("lang", excerpt.alias("excerpt")), "lang", sample_size
    ).collect()

    languages = tuple(sorted({row.lang for row in sample}))
    network = ByteNetwork(shape, len(languages))
    if len(languages) > 1:
        windows, window_counts = _split_into_windows(
            [row.excerpt for row in sample], shape.window
        )
        network.fit(
            windows,
            np.repeat([languages.index(row.lang) for row in sample], window_counts),
            steps,
        )
    return LanguageModel(languages, network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its probability `score`, computed over all windows of the text. Requires no shuffle.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the model has
    no languages. Ties resolve to the language that sorts first. Returns one row per input row, including
    duplicates. Existing `lang_pred` and `score` columns are replaced; other columns pass through.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            sanitize_text(column), "lang_pred string, score double", model.predict
        ),
    )


def _split_into_windows(texts: list[bytes], size: int) -> tuple[np.ndarray, list[int]]:
    """Split texts into padded windows of `size` bytes. Return the window matrix and the window count per text."""
    window_counts = [-(-len(text) // size) for text in texts]
    padded = b"".join(
        text.ljust(count * size, bytes([PAD_BYTE]))
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, size), window_counts
