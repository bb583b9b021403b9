"""Vocabulary files on their way to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: A vocabulary is a fixed file of a few MB; anything larger is refused, not broadcast.
MOST_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file of the vocabulary folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a vocabulary file as a broadcast variable."""
    content = Path(path).read_bytes()
    if len(content) > MOST_BYTES:
        raise ValueError(f"{path} has {len(content)} bytes, which is too large for a vocabulary")
    return spark.sparkContext.broadcast(content)
