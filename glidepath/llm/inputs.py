"""Input tables, vocabulary and pseudonymization secret for the built-in queries and the pipeline."""

from __future__ import annotations

import logging
import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.vocabulary import Vocabulary

log = logging.getLogger(__name__)

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Spark redacts settings with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.glidepath.pseudonym.secret"
INSECURE_DEFAULT_SECRET = "for trying the library only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and use a public default that lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set: these pseudonyms can be undone by anyone", SECRET_CONFIG_KEY
        )
    return secret or INSECURE_DEFAULT_SECRET
