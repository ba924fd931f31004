"""Jobs that run each operator on a data directory's corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from ebbline.llm.bpe import BpeCodec
from ebbline.llm.jaccard import JaccardJoin
from ebbline.llm.joins import broadcast_if_small
from ebbline.llm.licenses import scan_licenses
from ebbline.llm.main_text import extract_main_text, fit_weakly_supervised
from ebbline.llm.packing import tokenize_and_chunk, assign_to_sequences
from ebbline.llm.page_labels import page_outcomes
from ebbline.llm.quality import fit_log_ratios, score_quality
from ebbline.llm.reputation import classify_urls
from ebbline.llm.secret_scan import PLAIN_KINDS, scan_secrets
from ebbline.llm.tables import read_corpus_table, tokenizer_file
from ebbline.llm.urls import ALLOW, BLOCK, UrlRule
from ebbline.llm.vector_search import quantize, top_inner_products

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign chunks of ``docs`` to sequences, replacing their token ids with a CRC-32 checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return assign_to_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (word 5-gram Jaccard >= 0.8)."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted documents and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_log_ratios(docs, trusted_documents(spark, data_dir)))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that are labelled as high quality and not as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    ids = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_semi")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus ``PLAIN_KINDS`` counts and digest."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by longest matching rule, falling back to host reputation."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    articles = extract_main_text(pages, fit_weakly_supervised(pages))
    return classify_urls(pages, page_outcomes(articles, docs, labels), URL_RULES)


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the top 10 inner-product neighbours for each id divisible by ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k=10
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license names, notices and best match ``score`` (0 if none)."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    n_names = size("names").cast("long")
    max_notice_score = coalesce(array_max("notices.score"), lit(0.0))
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_names.alias("n_base"),
        array_min("names.word").alias("first_word"),
        array_max("names.word").alias("last_word"),
        format_labels(col("names.label")).alias("base_labels"),
        format_labels(concat("names.label", "notices.label")).alias("labels"),
        when(n_names > 0, 1.0).otherwise(max_notice_score).alias("score"),
        to_json("notices").alias("notices"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return codec.encode(docs, with_decoded=True).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without boilerplate such as menus, adverts and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weakly_supervised(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
