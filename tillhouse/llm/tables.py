"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import (
    LARGEST_PARTITION_BYTES,
    scale_shuffle_partitions,
    tune_session,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from any file system that Spark can access."""
    df = tune_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return scale_shuffle_partitions(df, LARGEST_PARTITION_BYTES)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return a file's path in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
