"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.llm.bpe import BpeCodec, encode_texts
from shopwarden.llm.embeddings import dedup_embeddings
from shopwarden.llm.frames import assign_fold
from shopwarden.llm.jaccard import jaccard_groups
from shopwarden.llm.language import fit_language_model, identify_languages
from shopwarden.llm.mixing import Source, mix_sources
from shopwarden.llm.negatives import mine_hard_negatives
from shopwarden.llm.packing import pack_pieces
from shopwarden.llm.runs import find_runs
from shopwarden.llm.tokens import tokenize_into_pieces
from shopwarden.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from shopwarden.sources.tables import read_output

SEQUENCE_LENGTH = 4096
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5


def cycling_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the documents in `folder`, holding out 20% of the labels."""
    train_labels_df = read_output(spark, folder, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(read_output(spark, folder, "documents"), train_labels_df)


def _resolve_tokenizer_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the placement of every document piece, with a checksum in place of its token IDs.

    Defaults to the word-level tokenizer in the directory set by the TOKENIZER_DIR environment variable.
    """
    pieces = tokenize_into_pieces(
        docs,
        _resolve_tokenizer_file(tokenizer_file),
        max_tokens=SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(
        read_output(spark, data_dir, "documents"), cycling_weights
    ).usage()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return dedup_embeddings(read_output(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored_df = score_toxicity(
        read_output(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_terms",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per piece."""
    return build_packing_manifest(
        read_output(spark, data_dir, "documents"), tokenizer_file
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_groups(
        read_output(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the documents held out."""
    docs = read_output(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of four or more consecutive repeats, and its text with the repeats collapsed."""
    return find_runs(read_output(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BpeCodec(_resolve_tokenizer_file(tokenizer_file))
    return encode_texts(
        read_output(spark, data_dir, "documents"), codec, and_back=True
    ).select(
        "doc_id",
        "n_tokens",
        *alias_columns(
            ids_sha256=F.sha2("ids", 256), decoded_sha256=F.sha2("decoded", 256)
        ),
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine five positives, each with five hard negatives, for every vector whose ID is a multiple of `anchor_every`."""
    return mine_hard_negatives(
        read_output(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )
