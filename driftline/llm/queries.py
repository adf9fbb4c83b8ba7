"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.best_fit import VectorBestFit
from driftline.llm.mixing import Mixture, cycled_weights
from driftline.llm.near_duplicates import find_similarity_classes
from driftline.llm.neighbours import NeighbourSearch
from driftline.llm.packing import pack_documents
from driftline.llm.quality import QualityRules
from driftline.llm.secrets import BASE_RULES, SecretLedger
from driftline.llm.segmentation import count_words
from driftline.llm.token_counts import count_tokens
from driftline.llm.urls import UrlRule, classify_urls, strip_html_tags
from driftline.llm.warc import read_archives, write_archives
from driftline.operators.partitions import repartition_if_few_splits
from driftline.storage.scratch import scratch_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a digest of those findings, and all `spans`."""
    scanned_df = SecretLedger(spark).scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Names are segmented using word counts from the pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        URL_RULES,
        count_words(pages.select(strip_html_tags(F.col("html")).alias("text"))),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    results = QualityRules().judge(
        repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `training_mixture`."""
    allocations = training_mixture().allot(read_table(spark, data_dir, "documents"))
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage and read back each page's record metadata."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return find_similarity_classes(
        repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=20).search(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    docs = repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the `training_sequences`, with a checksum in place of its token ids."""
    return training_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def training_mixture() -> Mixture:
    """Return a mixture with source weights cycling through 3, 1 and 2, totalling 1.5 epochs and capped at 2 per source."""
    return Mixture(cycled_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens with EOS id 2, returning one row per piece."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(
        repartition_if_few_splits(docs),
        tokenizer_path,
        end_id=2,
        fit=VectorBestFit(max_tokens=1024),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
