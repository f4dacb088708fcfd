"""Filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory for any other tables. All stages but the last preserve their input
columns. Each result is materialized as Parquet, so losing an executor recomputes at most one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.line_dedup import drop_common_lines
from shortlist.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from shortlist.llm.piece_vocabulary import load_vocabulary
from shortlist.llm.pieces import encode_and_verify
from shortlist.llm.queries import SOURCE_WEIGHTS, read_table, build_toxicity_model
from shortlist.llm.simhash import drop_near_duplicates
from shortlist.operators.parsing import repartition_if_needed
from shortlist.session import build_session
from shortlist.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    docs = repartition_if_needed(docs, "doc_id")
    return build_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and update ``n_chars``."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return drop_common_lines(docs).withColumn("n_chars", n_chars).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times."""
    mixed_df = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return repeat_copies(mixed_df).select(docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids and flag whether they decode back to the original."""
    return encode_and_verify(docs, load_vocabulary()).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the encoded rows"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline", args.local), args.inputs).write.parquet(
        args.out
    )
