"""Queries that run each corpus operator on a data directory with its production settings."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.llm import (
    collocations,
    decision_lists,
    fill_in_middle,
    fingerprints,
    html_extraction,
    language_id,
    mixing,
    packing,
    quality_classifier,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
)
from shelfmill.llm.corpus import read_documents, read_labels, resolve_tokenizer_path
from shelfmill.llm.pieces import tokenize_and_split
from shelfmill.llm.text_statistics import RATIOS, text_statistics
from shelfmill.operators.relational import project, union_by_name
from shelfmill.runtime import materialize, repartition_small_input
from shelfmill.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
INFILLING_SEED = 7

# Documents have no URL, so use their source as the host and their language as the section.
DOCUMENT_SITE = ("source", "lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a hash of its pattern spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"

    pattern_spans = f"filter(spans, s -> s.kind != '{secrets.RANDOM}')"
    return project(
        secrets.find_secrets(read_documents(spark, data_dir), whole_matches=True),
        "doc_id",
        **{f"n_{kind}": count_spans(kind) for kind in secrets.PATTERNS},
        base_sha256=f"sha2({serialize_spans(pattern_spans)}, 256)",
        spans=serialize_spans("spans"),
        n_random=count_spans(secrets.RANDOM),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page (by ``page_id``) and document (by ``doc_id``).

    The text model is trained on the documents, which are split into two folds and scored out of
    fold. For documents the result is an audit: it fills in a missing ``lang``, and differs from
    ``declared_lang`` where the stored value is wrong.
    """
    docs = read_documents(spark, data_dir)
    evidence = union_by_name(
        project(
            docs,
            "doc_id",
            "text",
            host="source",
            declared="lang",
            fold=language_id.FOLD,
        ),
        language_id.extract_page_evidence(read_table(spark, data_dir, "pages")),
    )
    model = language_id.train_model(docs)
    return language_id.identify_languages(evidence, model, "doc_id", "page_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, which is invariant to paragraph order."""
    return fingerprints.fingerprint_documents(
        repartition_small_input(read_documents(spark, data_dir))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    with_checksums = project(
        pieces, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)"
    )
    return packing.pack(with_checksums).pieces


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the base or learned rule that rejects it, if any."""
    statistics = materialize(
        text_statistics(repartition_small_input(read_documents(spark, data_dir)))
    )
    rules = decision_lists.learn_rules(statistics, read_labels(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = decision_lists.apply_rules(statistics, rules)
    return project(
        results, "doc_id", *count_columns, "base_failed", "kept", "rejected_by", *RATIOS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and source, and flag whether to keep it."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.train_classifier(docs, read_labels(spark, data_dir))
    return quality_classifier.classify(docs, model, DOCUMENT_SITE)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens in its best-scoring segmentation and in the encoder's output."""
    docs = read_documents(spark, data_dir)
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY), with_encoder=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    weights = mixing.cycled_weights(*SOURCE_WEIGHTS)
    allocations = mixing.plan_mix(read_documents(spark, data_dir), weights).documents
    return project(
        allocations, "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    deduplicated = substring_dedup.deduplicate_substrings(
        read_documents(spark, data_dir)
    )
    return project(
        deduplicated, "doc_id", "n_words", "n_removed", kept_sha256="sha2(text, 256)"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the
    lowest-scoring split, and ``n`` is the total word count.
    """
    top_phrases = collocations.top_collocations(
        collocations.find_collocations(read_documents(spark, data_dir))
    )
    aliases = {
        "a": "n_phrase",
        "l": "n_left",
        "r": "n_right",
        "n": "n_words",
        "score": "score",
    }
    return project(top_phrases, "lang", "rank", "phrase", **aliases)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return project(extracted, "page_id", "url", "text", n_chars="bigint(length(text))")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level FIM split, with hashes of the output and restored text."""
    examples = fill_in_middle.apply_fim(
        read_documents(spark, data_dir), seed=INFILLING_SEED
    )
    return project(
        examples.withColumnRenamed("n_units", "n"),
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        output_sha256="sha2(text, 256)",
        restored_sha256=f"sha2({fill_in_middle.restore_text()}, 256)",
    )
