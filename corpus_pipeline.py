"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last preserve the schema of ``docs``, including any extra columns. Every stage treats
null text as empty, reads long texts without truncation, drops rows with a null ``doc_id``, and returns an empty result
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.llm import (
    corpus,
    decontamination,
    jaccard_join,
    mixing,
    quality,
    token_shards,
)
from pedalgrid.sources.folders import FileSystem, new_temp_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk or toxic documents using a classifier co-trained on ``labels``. Duplicate rows get the same result."""
    return quality.drop_rejected(docs, corpus.read(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row per group (lowest ``doc_id``)."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that overlap a ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, reaches its target weight."""
    return mixing.mix_documents(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as indexed token ids and return their locations as read from the files."""
    return token_shards.encode_and_read_back(docs, folder)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing results to ``output`` or to a new directory under the shared folder.

    Each stage writes Parquet to ``<stage>/rows``, and the last also writes token files to ``<stage>/shards``. Stage
    directories are committed atomically, and a rerun with the same ``output`` skips completed stages. This resumes an
    interrupted run; use a new ``output`` if the input has changed.
    """
    output = output or new_temp_folder(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    filesystem = FileSystem(spark, output)
    for name, stage in STAGES:
        if not filesystem.exists(f"{output}/{name}"):
            staging_dir = filesystem.claim(output, "staging")
            options = (
                {"folder": f"{staging_dir}/shards"} if stage is write_token_ids else {}
            )
            with scratch_scope(spark):
                stage(spark, docs, sf_dir, **options).write.parquet(
                    f"{staging_dir}/rows"
                )
            filesystem.move(staging_dir, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}/rows")
    return docs
