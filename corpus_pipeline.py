"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The input tables are `documents`, `labels` and `benchmark`. Each stage consumes the full output of
the previous one, and all but the last preserve the input schema, including extra columns. The input
or output of any stage may be empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.decontamination import find_benchmark_passages
from queuelens.llm.jaccard.join import cluster_by_jaccard
from queuelens.llm.mixing import assign_cyclic_weights, mix_sources
from queuelens.llm.pii.examples import generate_synthetic_examples
from queuelens.llm.pii.model import train_span_model
from queuelens.llm.pii.redaction import redact
from queuelens.llm.quality import classify_quality
from queuelens.llm.queries import SOURCE_WEIGHTS, trusted_documents
from queuelens.llm.tables import broadcast_if_small, read_table, scratch_tables
from queuelens.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that differ too much from the trusted documents in their language.

    Also drops rows with null text, no words or a null `doc_id`. Languages with no trusted documents
    can't be scored and are kept. Rows that share a `doc_id` are kept or dropped together.
    """
    quality_results = classify_quality(docs, trusted_documents(spark, sf_dir))
    return _exclude_documents(docs, quality_results.filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest `doc_id`, from each cluster of exact and near duplicates.

    Texts that are null or have no words never match and are kept. Null `doc_id` rows are dropped.
    """
    clusters = cluster_by_jaccard(docs)
    canonical_docs = _exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids = _materialize_doc_ids(
        docs.select("doc_id").groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    deduplicated = (
        canonical_docs.join(duplicate_ids, "doc_id", "left_semi")
        .select("doc_id", F.struct("*").alias("row"), text_hash.alias("compared"))
        .groupBy("doc_id")
        .agg(F.min_by("row", F.struct("compared", F.to_json("row"))).alias("row"))
    )
    unique_docs = canonical_docs.join(duplicate_ids, "doc_id", "left_anti")
    return unique_docs.unionByName(deduplicated.select("row.*")).select(
        *_quoted_columns(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with all rows sharing their `doc_id`.

    Null and empty texts count as uncontaminated. Rows with a null `doc_id` are dropped.
    """
    matches = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, matches.filter(F.size("hit_words") > 0))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and null texts."""
    redacted = redact(docs, train_span_model(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources into blocks, with one row per passage by `shard`, `slot` and `position`.

    Null is treated as its own source. Duplicate rows count once, and rows with no words or a null
    `doc_id` produce no output.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).passages(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _materialize_doc_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df.select("doc_id")))


def _quoted_columns(docs: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        _materialize_doc_ids(rejected), "doc_id", "left_anti"
    ).select(*_quoted_columns(docs))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
