"""Queries that run each operator with default settings on the full tables of a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.decontamination import find_benchmark_passages
from queuelens.llm.jaccard.join import cluster_by_jaccard
from queuelens.llm.license_templates import standard_templates
from queuelens.llm.licenses import scan_licenses
from queuelens.llm.lm.scoring import score_documents, train_trie_model
from queuelens.llm.mixing import assign_cyclic_weights, mix_sources
from queuelens.llm.neighbours.descent import find_embedding_near_duplicates
from queuelens.llm.pii.candidates import PII_KINDS, RULE_GENERATORS
from queuelens.llm.pii.examples import generate_synthetic_examples
from queuelens.llm.pii.model import train_span_model
from queuelens.llm.pii.redaction import find_personal_data
from queuelens.llm.quality import classify_quality
from queuelens.llm.tables import read_table
from queuelens.llm.warc.captures import assemble_captures
from queuelens.llm.warc.reader import read_records
from queuelens.llm.warc.writer import write_archives
from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5
HELD_OUT_FOLD = 1


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `doc_id` of documents labelled high quality and not labelled toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links, component and kept flag, plus the audited recall, if any."""
    result = find_embedding_near_duplicates(read_table(spark, folder, "embeddings"))
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest id among its near duplicates."""
    return cluster_by_jaccard(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    return classify_quality(documents, trusted_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD
    model = train_trie_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC and read back each page's payload size, digest and revisit target."""
    archive_dir = write_archives(read_table(spark, folder, "pages"))
    captures = assemble_captures(read_records(spark, archive_dir), with_payloads=False)
    pages = materialize(
        captures.select(
            F.col("metadata")[0]["fields"]["page-id"].cast("long").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            "capture_id",
            F.coalesce("response.refers_to", "capture_id").alias("original"),
        )
    )
    originals = pages.select("capture_id", "page_id").toDF("original", "original_page")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original_page"))
    return join_skewed(pages, originals, ["original"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, and list all spans."""

    def format_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
            return F.struct(
                F.array_position(F.lit(list(PII_KINDS)), span.kind), span.start, label
            )

        return F.array_join(
            F.sort_array(F.transform(spans, with_sort_key))["label"], ","
        )

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spans_df = find_personal_data(
        documents, train_span_model(generate_synthetic_examples(spark))
    )
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(
            count_rule_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in RULE_GENERATORS
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in benchmark passages and a digest of the matched items."""
    matches_df = find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document when mixing by `SOURCE_WEIGHTS`."""
    documents = read_table(spark, folder, "documents")
    return mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's standard licenses and their word ranges as `license:start:end`."""
    licenses_df = scan_licenses(
        read_table(spark, folder, "documents"), standard_templates(spark)
    )
    match_labels = F.transform(
        "matches", lambda m: F.concat_ws(":", m.license, m.start, m.end)
    )
    return licenses_df.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
        F.array_join(match_labels, ",").alias("matches"),
    )
