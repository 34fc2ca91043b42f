"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Stages ignore columns outside the ``documents`` schema and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfmill.llm import mixing, packing, quality_classifier, secrets, simhash
from shelfmill.llm.corpus import (
    DOCUMENTS_SCHEMA,
    deduplicate_by_id,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
    exclude_documents,
)
from shelfmill.llm.pieces import tokenize_and_split
from shelfmill.llm.queries import DOCUMENT_SITE, PACKING_TOKENIZER, SOURCE_WEIGHTS
from shelfmill.operators.relational import align_to_schema, extend, project
from shelfmill.runtime import stored
from shelfmill.session import build_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Null text is treated as empty. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(
        align_to_schema(docs, DOCUMENTS_SCHEMA), "text", "lang", "source", "n_chars"
    )
    model = quality_classifier.train_classifier(docs, read_labels(spark, data_dir))
    rejected = quality_classifier.classify(docs, model, DOCUMENT_SITE).where("NOT kept")
    return exclude_documents(docs, rejected)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash group.

    Null and blank texts form a single group. Rows with a null id are dropped; the rest are
    deduplicated by id.
    """
    return simhash.drop_near_duplicates(align_to_schema(docs, DOCUMENTS_SCHEMA))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return _with_lengths(
        secrets.redact_secrets(align_to_schema(docs, DOCUMENTS_SCHEMA))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one at most three times.

    The last epoch over each source stops once its target is reached. Documents with no words or a
    null id are dropped, and rows that share an id count as one document.
    """
    mixed = mixing.build_mix(
        align_to_schema(docs, DOCUMENTS_SCHEMA), mixing.cycled_weights(*SOURCE_WEIGHTS)
    )
    return _with_lengths(mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each row into pieces with token ``ids``, a checksum, and a position in a sequence.

    Read sequences in ``training_order``. Rows that share an id, such as repeats from source
    mixing, go to different sequences. Null text yields only the end token, and pieces of equal
    length are packed in input order.
    """
    pieces = tokenize_and_split(
        align_to_schema(docs, DOCUMENTS_SCHEMA),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    packed = packing.pack(pieces, apart=["doc_id"]).pieces
    return extend(packed, ids_crc32="crc32(ids)", training_order=packing.TRAINING_ORDER)


def _with_lengths(docs: DataFrame) -> DataFrame:
    return project(
        docs, "doc_id", "text", "lang", "source", n_chars="bigint(length(text))"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), stage.__name__)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
