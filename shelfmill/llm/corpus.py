"""Corpus table schemas, readers and the row conventions shared by all operators."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

from shelfmill.functions.sql import listed, literal, quoted
from shelfmill.operators.joins import split_by_bloom_filter
from shelfmill.operators.relational import aggregate, project, union_by_name
from shelfmill.operators.sampling import uniform_sample
from shelfmill.runtime import materialize
from shelfmill.schema import to_ddl

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# A token delimited by ASCII whitespace. Matches the tokenization of Python's ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"

TEXT = "coalesce(text, '')"
VALID_TEXT = f"make_valid_utf8({TEXT})"
TEXT_BYTES = f"CAST({TEXT} AS binary)"
WORDS = f"regexp_extract_all({TEXT}, {literal(WORD)}, 0)"

MAX_TRAINING_ROWS = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(to_ddl(DOCUMENTS_SCHEMA)).parquet(
        f"{data_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``data_dir``. It covers a subset of the documents."""
    return spark.read.schema(to_ddl(LABELS_SCHEMA)).parquet(
        f"{data_dir}/labels.parquet"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def non_blank_lines(text: str) -> str:
    """Build SQL that splits ``text`` on line feeds and keeps the non-blank lines, untrimmed."""
    return f"filter(split({text}, '\\n'), line -> line RLIKE {literal(WORD)})"


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``doc_id`` with ``columns``, for operators that need a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose ``columns`` sort last is kept;
    maps and variants are not orderable, so they are compared as strings. Only the ids are shuffled
    unless duplicates exist.
    """
    keyed = project(docs, "doc_id", *columns).where("doc_id IS NOT NULL")
    if aggregate(keyed, ["doc_id"], n_rows="count(*)").where("n_rows > 1").count() == 0:
        return keyed
    return _last_per_id(keyed)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the output of :func:`deduplicate_by_id` against ``excluded`` on ``doc_id``.

    A size-bounded Bloom filter is applied at the scan, so only possible matches are shuffled. If
    there are too many ids for the filter, all documents are shuffled.
    """
    ids = materialize(project(excluded, "doc_id"))
    rows = project(docs, "doc_id", row="struct(*)")
    candidates, unmatched = split_by_bloom_filter(rows, ids, "doc_id")
    return union_by_name(unmatched, candidates.join(ids, "doc_id", "anti")).selectExpr(
        "row.*"
    )


def sample_training_rows(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, one per labelled ``doc_id``, and add the label as ``good``.

    The sample is uniform and depends only on the ids. Labels with a null id or ``quality`` are
    ignored, and a document with multiple labels is good only if all of them are positive.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = aggregate(valid_labels, ["doc_id"], good="min(quality) > 0")
    sampled = df.join(
        F.broadcast(uniform_sample(doc_labels, limit, ["doc_id"])), "doc_id"
    )
    return _last_per_id(sampled)


def _last_per_id(df: DataFrame) -> DataFrame:
    dtypes = {
        field.name: field.dataType for field in df.schema if field.name != "doc_id"
    }
    row = f"struct({listed(dtypes)})"
    last_row = f"max({row})"
    if not all(map(_is_orderable, dtypes.values())):
        keys = (
            quoted(c) if _is_orderable(dtypes[c]) else f"string({quoted(c)})"
            for c in dtypes
        )
        last_row = f"max_by({row}, struct({', '.join(keys)}))"
    return aggregate(df, ["doc_id"], last=last_row).selectExpr("doc_id", "last.*")


def _is_orderable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_orderable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_orderable(kind.elementType)
    return isinstance(kind, AtomicType) and not isinstance(kind, VariantType)
