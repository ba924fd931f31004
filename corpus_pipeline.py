"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.jaccard import JaccardJoin
from ebbline.llm.jobs import packing_layout, trusted_documents
from ebbline.llm.quality import fit_log_ratios, filter_by_quality
from ebbline.llm.secret_scan import redact_secrets
from ebbline.llm.tables import read_corpus_table
from ebbline.sources.workspace import job_folder, publish


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to the trusted corpus."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ``doc_id``. Null-ID rows are kept."""
    return JaccardJoin(docs).deduplicated()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted documents."""
    return redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Null text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under the stage name."""
    job_dir = job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs
