"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. `run` checkpoints each stage's output to Parquet and the next stage reads it back, so losing an executor
reruns only a few tasks, and an interrupted application reruns only the stage that was in progress.

    spark-submit corpus_pipeline.py --data <folder> --target <folder>
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, pmod, xxhash64

from claimtrail.llm.frames import WHITESPACE_CHARS, unpack_row, pack_row
from claimtrail.llm.near_dedup import NearDuplicateDetector
from claimtrail.llm.packing import tokenize_and_split, pack_pieces
from claimtrail.llm.quality import QualityClassifier
from claimtrail.llm.queries import production_mix
from claimtrail.llm.suffix_dedup import remove_repeated_bytes
from claimtrail.session import new_scratch_path, checkpoint_to_parquet
from claimtrail.sources.files import HadoopPath, pin_settings

# Each output shard holds the tokens of roughly this many rows from the mixing stage.
_SHARD_ROWS = 4096


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and pack the other columns into a struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", pack_row(docs, "text"))


def _unpack_metadata(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the metadata struct in `rows` to restore the columns of `docs`."""
    return rows.select(*unpack_row(docs, col("text")))


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that have null or blank text or are rejected by a weakly supervised quality classifier.

    Texts are scored without truncation, and duplicate rows get the same result. Other columns pass through regardless
    of name. Empty input produces empty output.
    """
    return _unpack_metadata(
        QualityClassifier.fit(docs).classify(_pack_metadata(docs)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates. Drop rows with a null ID.

    Texts are compared without truncation, and null or blank texts never match other documents. Duplicate rows are kept
    once. Other columns pass through regardless of name. Empty input produces empty output.
    """
    return NearDuplicateDetector().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes. Drop rows with a null ID or no remaining words.

    Texts are searched without truncation, and duplicate rows count as one document. Other columns pass through
    regardless of name. Empty input produces empty output.
    """
    cleaned_df = remove_repeated_bytes(_pack_metadata(docs)).filter(
        col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return _update_char_count(_unpack_metadata(cleaned_df, docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights. Emit one row per sampled copy, with the document's ID.

    A partially sampled document, common for very long ones, yields one row per contiguous span, so non-adjacent text
    is never concatenated. Null counts as its own source, rows with a null ID or no words are dropped, and duplicate
    rows count as one document. Other columns pass through regardless of name. Empty input produces empty output.
    """
    return _update_char_count(production_mix(docs).documents())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its pieces and their token `ids` into 1,024-token sequences.

    The output is keyed by `row_id` and `piece`. No sequence contains two pieces of the same document. Sequences are
    hashed to a `shard`, so each shard follows the mixture weights. Null text yields only the end token, and long text
    is split into as many pieces as needed. Other columns are ignored regardless of name. Empty input produces empty
    output.
    """
    packed_df = pack_pieces(tokenize_and_split(docs), apart="doc_id").pieces
    shard = pmod(xxhash64("sequence_id"), docs.count() // _SHARD_ROWS + 1).alias(
        "shard"
    )
    piece_cols = "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    return packed_df.select(
        *piece_cols, "sequence_id", "offset", "ids", "row_id", shard
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run_stages(
    spark: SparkSession, sf_dir: str, target: str
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages in order, checkpoint each under `target`, and yield its output path and DataFrame.

    Stages completed by an earlier run are read from their checkpoints. An interrupted stage is rerun in a new attempt
    directory, so nothing is overwritten. A target initialized with a different input directory is rejected.
    """
    source_path = f"{sf_dir}/documents.parquet"
    docs = spark.read.parquet(source_path)
    pin_settings(
        spark, target, json.dumps({"documents": HadoopPath(spark, source_path).uri()})
    )
    for name, stage in STAGES:
        num_attempts = len(HadoopPath(spark, f"{target}/{name}").children())
        stage_dir = f"{target}/{name}/attempt-{num_attempts}"
        if HadoopPath(spark, f"{stage_dir}/_SUCCESS").exists():
            docs = spark.read.parquet(stage_dir)
        else:
            stage_dir = f"{target}/{name}/attempt-{num_attempts + 1}"
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), stage_dir)
        yield stage_dir, docs


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Take `<sf_dir>/documents.parquet` through all stages. An empty table gives an empty result.

    `target` is by default a new folder in the shared scratch space. Give that of a stopped run to complete it.
    """
    *_, (_, pieces_df) = run_stages(
        spark, sf_dir, target or new_scratch_path(spark, "corpus")
    )
    return pieces_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        "corpus_pipeline", description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--target",
        required=True,
        help="folder for the stages; those finished there are kept",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for stage_dir, stage_df in run_stages(spark, args.data, args.target):
        print(stage_df.count(), stage_dir, flush=True)


if __name__ == "__main__":
    main()
