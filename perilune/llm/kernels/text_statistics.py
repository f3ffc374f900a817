"""Features that distinguish prose from low-quality text in any whitespace-delimited language."""

import math
import operator
from collections.abc import Iterator

import pyarrow as pa

TEXT_FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "plain_words",
    "shouted_words",
    "stuttered_words",
    "repeated_phrases",
    "symbols_per_word",
    "exclamations_per_word",
    "digits_per_word",
    "stops_per_word",
    "repeated_lines",
    "unfinished_lines",
)


def compute_text_features(text: str) -> list[float]:
    """Return the `TEXT_FEATURES` of a text, or zeros if it has no words. All except the log features are in [0, 1]."""
    words = text.split()
    if not words:
        return [0.0] * len(TEXT_FEATURES)
    lengths = list(map(len, words))
    text_bytes = text.encode()
    lines = [line for line in map(str.strip, text.split("\n")) if line]

    def count_chars_capped(characters: bytes) -> int:
        return min(
            len(text_bytes) - len(text_bytes.translate(None, characters)), len(words)
        )

    word_counts = (
        sum(map(lengths.count, (1, 2, 3))),
        sum(map(str.isalpha, words)),
        sum(map(str.isupper, words)),
        sum(map(operator.eq, words, words[1:])),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
        count_chars_capped(b"#$%&*+<=>@[\\]^_{|}~"),
        count_chars_capped(b"!?"),
        count_chars_capped(b"0123456789"),
        count_chars_capped(b".,;:"),
    )
    line_counts = (
        len(lines) - len(set(lines)),
        sum(line[-1] not in '.!?:"”»。' for line in lines),
    )
    log_features = [math.log1p(len(words)), math.log(sum(lengths) / len(words))]
    return (
        log_features
        + [count / len(words) for count in word_counts]
        + [count / len(lines) for count in line_counts]
    )


def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the binary `text` column with its feature vector, `statistics`."""
    for batch in batches:
        features = [
            compute_text_features(text.as_py().decode(errors="replace"))
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "statistics", pa.array(features, pa.list_(pa.float32()))
        )
